-- Hours without a usable reading of gateways that have one in half of their hours and in 24 at least.
WITH readings AS ({default_on_error}), gateways AS (
    SELECT DISTINCT part, msg_offset, partition_key FROM hub_messages
    WHERE starts_with(partition_key, 'gw-')
), active AS (
    SELECT DISTINCT g.partition_key, date_trunc('hour', r.arrived_at) AS hour_start
    FROM readings r JOIN gateways g ON r.part = g.part AND r.msg_offset = g.msg_offset
    WHERE r.fields_read >= 2
), usual AS (
    SELECT partition_key, min(hour_start) AS since FROM active GROUP BY partition_key
    HAVING count(*) >= 24 AND count(*) >= 0.5 * (date_diff('hour', min(hour_start), max(hour_start)) + 1)
), hours AS (
    SELECT partition_key, unnest(generate_series(
        since, (SELECT date_trunc('hour', max(arrived_at)) FROM hub_messages) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM usual
)
SELECT partition_key, hour_start FROM hours ANTI JOIN active USING (partition_key, hour_start)
