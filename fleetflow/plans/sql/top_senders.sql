-- The ten partition keys with the most distinct events; ties by key.
WITH events AS (
    SELECT DISTINCT part, msg_offset, partition_key FROM hub_messages
    WHERE partition_key IS NOT NULL
), counted AS (
    SELECT partition_key, count(*) AS events FROM events GROUP BY partition_key
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY events DESC, partition_key) AS INTEGER) AS rank,
           partition_key, events
    FROM counted
)
SELECT rank, partition_key, events FROM ranked WHERE rank <= 10
