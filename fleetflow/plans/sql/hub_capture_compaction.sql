-- The capture with each (part, msg_offset) once; repeats are identical rows.
SELECT DISTINCT part, msg_offset, arrived_at, partition_key, content_type, payload
FROM hub_messages
