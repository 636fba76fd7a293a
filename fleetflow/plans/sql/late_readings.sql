-- Valid readings that reached the hub more than an hour after their event time.
WITH valid AS ({valid_readings})
SELECT part, msg_offset, pos, deviceid, event_time, arrived_at,
       (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM valid
WHERE epoch_us(arrived_at) - epoch_us(event_time) > CAST(3600000000 AS BIGINT)
