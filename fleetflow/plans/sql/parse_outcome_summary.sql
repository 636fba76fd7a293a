-- Readings per hub partition and number of fields read.
WITH readings AS ({default_on_error})
SELECT part, fields_read, count(*) AS readings FROM readings GROUP BY part, fields_read
