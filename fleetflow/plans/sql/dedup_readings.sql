-- One row per distinct (device, instant, position) among valid readings.
WITH valid AS ({valid_readings})
SELECT deviceid, event_time, latitude, longitude, count(*) AS copies,
       min(arrived_at) AS first_arrived_at
FROM valid GROUP BY deviceid, event_time, latitude, longitude
