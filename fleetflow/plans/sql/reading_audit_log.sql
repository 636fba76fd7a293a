-- One audit line per reading, in the order id, latitude, longitude, timestamp.
WITH readings AS ({default_on_error})
SELECT part, msg_offset, pos,
       'Emitting device id ' || CAST(deviceid AS VARCHAR) || ' with a latitude of '
       || CAST(latitude AS VARCHAR) || ', longitude of ' || CAST(longitude AS VARCHAR)
       || ', and timestamp of ' || "timestamp" AS line
FROM readings
