-- The three devices nearest to each zone's centre, by their newest positions.
WITH newest AS ({latest_by_event_time}), away AS (
    SELECT z.zone_id, r.deviceid, 2 * 6371.0088 * asin(sqrt(least(pow(sin(radians(z.latitude - r.latitude) / 2), 2) + cos(radians(r.latitude)) * cos(radians(z.latitude)) * pow(sin(radians(z.longitude - r.longitude) / 2), 2), 1.0))) AS distance_km
    FROM zones z, newest r WHERE z.latitude BETWEEN -90 AND 90 AND z.longitude BETWEEN -180 AND 180
)
SELECT zone_id, CAST(row_number() OVER w AS INTEGER) AS rank, deviceid, distance_km FROM away
WINDOW w AS (PARTITION BY zone_id ORDER BY distance_km, deviceid)
QUALIFY row_number() OVER w <= 3
