-- Readings per timestamp form; a listed shape with an impossible value is 'other'.
WITH timed AS ({reading_event_times}), classified AS (
    SELECT CASE
             WHEN "timestamp" = '' THEN 'empty'
             WHEN event_time IS NULL THEN 'other'
             WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z') THEN 'iso_utc'
             WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}:\d{2}') THEN 'iso_offset'
             WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'plain'
             ELSE 'epoch_ms' END AS format
    FROM timed
)
SELECT format, count(*) AS readings FROM classified GROUP BY format
