-- Every reading without its timestamp.
WITH readings AS ({default_on_error})
SELECT deviceid, latitude, longitude FROM readings
