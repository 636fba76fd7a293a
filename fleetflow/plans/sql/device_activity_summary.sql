-- Per device id read: readings, full readings, messages, first and last arrival.
WITH readings AS ({default_on_error})
SELECT deviceid, count(*) AS readings,
       count(*) FILTER (WHERE fields_read = 4) AS full_readings,
       count(DISTINCT (part, msg_offset)) AS messages,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM readings WHERE fields_read >= 2
GROUP BY deviceid
