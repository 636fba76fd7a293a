-- Distance between consecutive valid readings of a device, summed by the UTC day on which each step ends.
WITH valid AS ({valid_readings}), steps AS (
    SELECT deviceid, CAST(event_time AS DATE) AS day, latitude, longitude,
           lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
    FROM valid
    WINDOW w AS (PARTITION BY deviceid ORDER BY event_time, arrived_at, part, msg_offset, pos)
)
SELECT deviceid, day, count(*) AS readings,
       coalesce(sum(CASE WHEN prev_lat IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(
           pow(sin(radians(latitude - prev_lat) / 2), 2)
           + cos(radians(prev_lat)) * cos(radians(latitude))
             * pow(sin(radians(longitude - prev_lon) / 2), 2), 1.0))) END), 0.0) AS distance_km
FROM steps GROUP BY deviceid, day
