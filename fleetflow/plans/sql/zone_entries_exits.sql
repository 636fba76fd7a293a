-- Readings that lie in a zone where the device's reading before did not (entry), or the other way round (exit).
WITH valid AS ({valid_readings}), inside AS ({reading_zones}), ordered AS (
    SELECT deviceid, event_time, part, msg_offset, pos,
           lag(part) OVER w AS prev_part, lag(msg_offset) OVER w AS prev_offset, lag(pos) OVER w AS prev_pos
    FROM valid
    WINDOW w AS (PARTITION BY deviceid ORDER BY event_time, arrived_at, part, msg_offset, pos)
)
SELECT o.deviceid, i.zone_id, 'entry' AS event, o.event_time, o.part, o.msg_offset, o.pos
FROM ordered o JOIN inside i ON (o.part, o.msg_offset, o.pos) = (i.part, i.msg_offset, i.pos)
WHERE NOT EXISTS (SELECT 1 FROM inside b WHERE (b.part, b.msg_offset, b.pos, b.zone_id) = (o.prev_part, o.prev_offset, o.prev_pos, i.zone_id))
UNION ALL
SELECT o.deviceid, b.zone_id, 'exit', o.event_time, o.part, o.msg_offset, o.pos
FROM ordered o JOIN inside b ON (o.prev_part, o.prev_offset, o.prev_pos) = (b.part, b.msg_offset, b.pos)
WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE (i.part, i.msg_offset, i.pos, i.zone_id) = (o.part, o.msg_offset, o.pos, b.zone_id))
