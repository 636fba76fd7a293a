-- Distinct hub events at or after the relay group's latest committed offset
-- for their partition; a partition without a commit starts at its first event.
WITH events AS (
    SELECT DISTINCT part, msg_offset, arrived_at, payload FROM hub_messages
), commits AS (
    SELECT part, committed_offset,
           row_number() OVER (PARTITION BY part ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE consumer_group = 'relay-main' AND source = 'hub'
)
SELECT e.part, e.msg_offset, e.arrived_at, e.payload
FROM events e LEFT JOIN commits c ON e.part = c.part AND c.rn = 1
WHERE c.committed_offset IS NULL OR e.msg_offset >= c.committed_offset
