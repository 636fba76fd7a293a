-- Each distinct hub event cut at every '}' with Java String.split semantics:
-- trailing empty pieces dropped, an empty payload gives one empty piece, a
-- payload of only '}' gives none; each piece gets its '}' back.
WITH events AS (
    SELECT DISTINCT part, msg_offset, arrived_at, payload FROM hub_messages
    WHERE payload IS NOT NULL
), pieces AS (
    SELECT part, msg_offset, arrived_at,
           CASE WHEN payload = '' OR rtrim(payload, '}') <> ''
                THEN string_split(rtrim(payload, '}'), '}') ELSE [] END AS parts
    FROM events
)
SELECT part, msg_offset, arrived_at,
       CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos,
       unnest(parts) || '}' AS fragment
FROM pieces
