-- Device ids read from the hub with no row in the stored device table.
WITH readings AS ({default_on_error})
SELECT deviceid, min(arrived_at) AS first_arrived_at, count(*) AS readings
FROM readings
WHERE fields_read >= 2 AND deviceid NOT IN (SELECT deviceid FROM device_data WHERE deviceid IS NOT NULL)
GROUP BY deviceid
