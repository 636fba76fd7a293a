-- Devices whose last-arrived valid reading is not their newest by event time.
WITH valid AS ({valid_readings}), per_device AS (
    SELECT deviceid,
           arg_max(event_time, (arrived_at, part, msg_offset, pos)) AS arrived_event_time,
           max(event_time) AS newest_event_time
    FROM valid GROUP BY deviceid
)
SELECT * FROM per_device WHERE arrived_event_time < newest_event_time
