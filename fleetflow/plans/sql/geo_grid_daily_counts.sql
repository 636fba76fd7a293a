-- Valid readings and distinct devices per UTC day and one-degree cell.
WITH valid AS ({valid_readings})
SELECT CAST(event_time AS DATE) AS day,
       CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS readings, count(DISTINCT deviceid) AS devices
FROM valid GROUP BY ALL
