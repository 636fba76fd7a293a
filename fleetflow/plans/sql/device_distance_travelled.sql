-- Haversine distance (radius 6371.0088 km) summed over consecutive valid
-- readings of each device in (event_time, arrival key) order.
WITH valid AS ({valid_readings}), steps AS (
    SELECT deviceid, latitude, longitude,
           lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
    FROM valid
    WINDOW w AS (PARTITION BY deviceid ORDER BY event_time, arrived_at, part, msg_offset, pos)
), dist AS (
    SELECT deviceid,
           CASE WHEN prev_lat IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(
               pow(sin(radians(latitude - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(latitude))
                 * pow(sin(radians(longitude - prev_lon) / 2), 2), 1.0))) END AS d
    FROM steps
)
SELECT deviceid, count(*) AS readings, coalesce(sum(d), 0.0) AS distance_km
FROM dist GROUP BY deviceid
