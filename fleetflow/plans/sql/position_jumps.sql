-- Valid readings whose speed from the previous one exceeds 1000 km/h.
WITH valid AS ({valid_readings}), steps AS (
    SELECT deviceid, part, msg_offset, pos, latitude, longitude, event_time,
           lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon,
           lag(event_time) OVER w AS prev_time
    FROM valid
    WINDOW w AS (PARTITION BY deviceid ORDER BY event_time, arrived_at, part, msg_offset, pos)
), measured AS (
    SELECT deviceid, part, msg_offset, pos,
           2 * 6371.0088 * asin(sqrt(least(
               pow(sin(radians(latitude - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(latitude))
                 * pow(sin(radians(longitude - prev_lon) / 2), 2), 1.0))) AS distance_km,
           (epoch_us(event_time) - epoch_us(prev_time)) / 1e6 AS elapsed_seconds
    FROM steps WHERE prev_time IS NOT NULL
)
SELECT deviceid, part, msg_offset, pos, distance_km, elapsed_seconds,
       distance_km / (elapsed_seconds / 3600.0) AS speed_kmh
FROM measured
WHERE elapsed_seconds > 0 AND distance_km / (elapsed_seconds / 3600.0) > 1000.0
