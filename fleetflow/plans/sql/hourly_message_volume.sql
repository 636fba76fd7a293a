-- Per hub partition and UTC arrival hour: distinct messages, their fragments and
-- the fully read ones.
WITH events AS (
    SELECT DISTINCT part, msg_offset, arrived_at FROM hub_messages
), readings AS ({default_on_error}), msg AS (
    SELECT part, date_trunc('hour', arrived_at) AS window_start, count(*) AS messages
    FROM events GROUP BY ALL
), frag AS (
    SELECT part, date_trunc('hour', arrived_at) AS window_start, count(*) AS readings,
           count(*) FILTER (WHERE fields_read = 4) AS full_readings
    FROM readings GROUP BY ALL
)
SELECT m.part, m.window_start, m.messages, coalesce(f.readings, 0) AS readings,
       coalesce(f.full_readings, 0) AS full_readings
FROM msg m LEFT JOIN frag f ON m.part = f.part AND m.window_start = f.window_start
