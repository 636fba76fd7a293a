-- Payload texts whose number of relayed hub events (below the relay group's
-- committed offset) differs from their number of unkeyed topic records.
WITH commits AS (
    SELECT part, committed_offset,
           row_number() OVER (PARTITION BY part ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE consumer_group = 'relay-main' AND source = 'hub'
), events AS (
    SELECT DISTINCT part, msg_offset, payload FROM hub_messages WHERE payload IS NOT NULL
), hub_side AS (
    SELECT e.payload, count(*) AS hub_events
    FROM events e JOIN commits c ON e.part = c.part AND c.rn = 1
    WHERE e.msg_offset < c.committed_offset
    GROUP BY e.payload
), topic_side AS (
    SELECT try(decode(record_value)) AS payload, count(*) AS topic_copies
    FROM topic_records
    WHERE topic = 'device' AND record_key IS NULL AND record_value IS NOT NULL
      AND try(decode(record_value)) IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(h.payload, t.payload) AS payload, coalesce(h.hub_events, 0) AS hub_events,
       coalesce(t.topic_copies, 0) AS topic_copies
FROM hub_side h FULL OUTER JOIN topic_side t ON h.payload = t.payload
WHERE coalesce(h.hub_events, 0) <> coalesce(t.topic_copies, 0)
