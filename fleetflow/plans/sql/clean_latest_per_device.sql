-- The last-arrived fully read reading of every device id.
WITH readings AS ({default_on_error}), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid
                                 ORDER BY arrived_at DESC, part DESC, msg_offset DESC, pos DESC) AS rn
    FROM readings WHERE fields_read = 4
)
SELECT deviceid, "timestamp", latitude, longitude FROM ranked WHERE rn = 1
