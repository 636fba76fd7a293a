-- Fully read readings whose coordinates are not a place on Earth (NaN included).
WITH readings AS ({default_on_error})
SELECT part, msg_offset, pos, deviceid, latitude, longitude
FROM readings
WHERE fields_read = 4
  AND NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
           AND NOT isnan(latitude) AND NOT isnan(longitude))
