-- Visits last from an entry until just before the next exit, or up to and with the device's last reading.
WITH valid AS ({valid_readings}), moves AS ({zone_entries_exits}), paired AS (
    SELECT deviceid, zone_id, event, event_time AS starts, lead(event_time) OVER w AS ends
    FROM moves m JOIN valid v USING (part, msg_offset, pos, deviceid, event_time)
    WINDOW w AS (PARTITION BY deviceid, zone_id ORDER BY event_time, v.arrived_at, part, msg_offset, pos)
), visits AS (
    SELECT zone_id, deviceid, starts, ends, (SELECT max(event_time) FROM valid v WHERE v.deviceid = p.deviceid) AS last_seen
    FROM paired p WHERE event = 'entry' AND (ends IS NULL OR ends > starts)
), counted AS (
    SELECT a.zone_id, a.starts AS peak_at, count(DISTINCT b.deviceid) AS peak_devices
    FROM (SELECT DISTINCT zone_id, starts FROM visits) a JOIN visits b
      ON a.zone_id = b.zone_id AND b.starts <= a.starts AND (a.starts < b.ends OR (b.ends IS NULL AND a.starts <= b.last_seen))
    GROUP BY ALL
)
SELECT zone_id, peak_devices, peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY peak_devices DESC, peak_at) = 1
