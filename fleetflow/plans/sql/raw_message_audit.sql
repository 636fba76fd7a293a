-- Two audit lines per distinct hub event; a null payload is written as null.
WITH events AS (
    SELECT DISTINCT part, msg_offset, payload FROM hub_messages
)
SELECT part, msg_offset, 'logger' AS source,
       'Tuple value: ' || coalesce(payload, 'null') AS line
FROM events
UNION ALL
SELECT part, msg_offset, 'parser' AS source,
       'Read tuple ' || coalesce(payload, 'null') || ' from stream.' AS line
FROM events
