-- Each device's newest valid reading by event time; arrival key breaks ties.
WITH valid AS ({valid_readings}), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid
                                 ORDER BY event_time DESC, arrived_at DESC, part DESC,
                                          msg_offset DESC, pos DESC) AS rn
    FROM valid
)
SELECT deviceid, event_time, latitude, longitude, arrived_at FROM ranked WHERE rn = 1
