-- Devices whose last-arrived reading was only partly read.
WITH readings AS ({default_on_error}), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid
                                 ORDER BY arrived_at DESC, part DESC, msg_offset DESC, pos DESC) AS rn
    FROM readings
)
SELECT deviceid, fields_read, "timestamp", latitude, longitude
FROM ranked WHERE rn = 1 AND fields_read < 4
