-- The record published for each distinct hub event: topic 'device', no key,
-- the payload as UTF-8 bytes.
SELECT DISTINCT part, msg_offset, 'device' AS topic, CAST(NULL AS BLOB) AS key,
       encode(payload) AS value
FROM hub_messages
