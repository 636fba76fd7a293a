-- Capture rows that share (part, msg_offset) with another row.
SELECT part, msg_offset, count(*) AS copies
FROM hub_messages
GROUP BY part, msg_offset
HAVING count(*) > 1
