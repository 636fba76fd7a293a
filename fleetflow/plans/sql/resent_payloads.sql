-- Payload texts carried by two or more distinct hub events.
WITH events AS (
    SELECT DISTINCT part, msg_offset, arrived_at, payload FROM hub_messages
    WHERE payload IS NOT NULL AND payload <> ''
)
SELECT payload, count(*) AS events, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at
FROM events
GROUP BY payload
HAVING count(*) >= 2
