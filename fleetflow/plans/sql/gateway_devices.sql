-- Devices reporting through each gw- sender, with readings and messages.
WITH readings AS ({default_on_error}), gateways AS (
    SELECT DISTINCT part, msg_offset, partition_key FROM hub_messages
    WHERE starts_with(partition_key, 'gw-')
)
SELECT g.partition_key, r.deviceid, count(*) AS readings,
       count(DISTINCT (r.part, r.msg_offset)) AS messages
FROM readings r JOIN gateways g ON r.part = g.part AND r.msg_offset = g.msg_offset
WHERE r.fields_read >= 2
GROUP BY g.partition_key, r.deviceid
