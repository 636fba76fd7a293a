-- Valid readings at most radius_km from the centre of a usable zone.
WITH valid AS ({valid_readings})
SELECT r.part, r.msg_offset, r.pos, r.deviceid, r.event_time, z.zone_id, z.name AS zone_name
FROM valid r JOIN zones z
  ON z.latitude BETWEEN -90 AND 90 AND z.longitude BETWEEN -180 AND 180 AND isfinite(z.radius_km) AND z.radius_km >= 0
 AND 2 * 6371.0088 * asin(sqrt(least(pow(sin(radians(z.latitude - r.latitude) / 2), 2) + cos(radians(r.latitude)) * cos(radians(z.latitude)) * pow(sin(radians(z.longitude - r.longitude) / 2), 2), 1.0))) <= z.radius_km
