-- Fully read readings placed on Earth with an event time.
WITH readings AS ({default_on_error}), timed AS ({reading_event_times})
SELECT r.part, r.msg_offset, r.arrived_at, r.pos, r.deviceid, t.event_time, r.latitude, r.longitude
FROM readings r
JOIN timed t ON r.part = t.part AND r.msg_offset = t.msg_offset AND r.pos = t.pos
WHERE r.fields_read = 4 AND t.event_time IS NOT NULL
  AND r.latitude BETWEEN -90 AND 90 AND r.longitude BETWEEN -180 AND 180
  AND NOT isnan(r.latitude) AND NOT isnan(r.longitude)
