-- The stored device table in long cell form; null cells are absent.
SELECT deviceid AS row_key, 'cf' AS family, 'timestamp' AS qualifier, "timestamp" AS value
FROM device_data WHERE "timestamp" IS NOT NULL
UNION ALL
SELECT deviceid, 'cf', 'latitude', CAST(latitude AS VARCHAR)
FROM device_data WHERE latitude IS NOT NULL
UNION ALL
SELECT deviceid, 'cf', 'longitude', CAST(longitude AS VARCHAR)
FROM device_data WHERE longitude IS NOT NULL
