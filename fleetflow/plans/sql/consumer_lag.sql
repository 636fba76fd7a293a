-- Latest commit of each group per (source, part), against one past the last
-- offset of that partition in the hub or the topic.
WITH latest AS (
    SELECT consumer_group, source, part, committed_offset,
           row_number() OVER (PARTITION BY consumer_group, source, part
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
), ends AS (
    SELECT 'hub' AS source, part, max(msg_offset) + 1 AS end_offset
    FROM hub_messages GROUP BY part
    UNION ALL
    SELECT 'topic' AS source, topic_part AS part, max(topic_offset) + 1 AS end_offset
    FROM topic_records WHERE topic = 'device' GROUP BY topic_part
)
SELECT l.consumer_group, l.source, l.part, l.committed_offset, e.end_offset,
       e.end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e ON l.source = e.source AND l.part = e.part
WHERE l.rn = 1
