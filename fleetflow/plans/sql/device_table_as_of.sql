-- The merged table when only readings that arrived by 2026-03-05 12:00 UTC count.
WITH readings AS ({default_on_error}), candidates AS (
    SELECT CAST(deviceid AS BIGINT) AS deviceid, "timestamp", latitude, longitude,
           arrived_at, part, msg_offset, pos
    FROM readings WHERE arrived_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
    UNION ALL
    SELECT deviceid, "timestamp", latitude, longitude, arrived_at, part, msg_offset, pos
    FROM device_data
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid
                                 ORDER BY arrived_at DESC NULLS LAST, part DESC NULLS LAST,
                                          msg_offset DESC NULLS LAST, pos DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT deviceid, "timestamp", latitude, longitude, arrived_at, part, msg_offset, pos
FROM ranked WHERE rn = 1
