-- Per hub partition over distinct events: counts, code-point lengths and the
-- largest number of fragments in one message.
WITH events AS (
    SELECT DISTINCT part, msg_offset, payload FROM hub_messages
), sized AS (
    SELECT part, payload,
           coalesce(length(payload), 0) AS chars,
           CASE WHEN payload IS NULL THEN 0
                WHEN payload = '' OR rtrim(payload, '}') <> ''
                THEN len(string_split(rtrim(payload, '}'), '}'))
                ELSE 0 END AS fragments
    FROM events
)
SELECT part,
       count(*) AS messages,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       CAST(sum(chars) AS BIGINT) AS total_chars,
       CAST(max(chars) AS INTEGER) AS max_chars,
       CAST(max(fragments) AS INTEGER) AS max_fragments
FROM sized
GROUP BY part
