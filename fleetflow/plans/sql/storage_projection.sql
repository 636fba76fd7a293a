-- The four stored fields of every reading, defaults included.
WITH readings AS ({default_on_error})
SELECT "timestamp", deviceid, latitude, longitude FROM readings
