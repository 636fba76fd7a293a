-- Rows of the merged table not refreshed within a day of the last hub arrival.
WITH merged AS ({device_table_upsert}), now AS (
    SELECT max(arrived_at) AS t FROM hub_messages
)
SELECT deviceid, arrived_at FROM merged, now
WHERE arrived_at IS NULL OR arrived_at < now.t - INTERVAL 24 HOUR
