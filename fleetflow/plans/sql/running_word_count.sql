-- Each word occurrence with the number of occurrences of the same word at or
-- before it in (sentence_id, pos) order.
WITH split AS (
    SELECT sentence_id,
           list_filter(regexp_split_to_array(sentence, '[ \t\r\n]+'), lambda w: w <> '') AS words
    FROM sentences WHERE sentence IS NOT NULL
), occurrences AS (
    SELECT sentence_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
           unnest(words) AS word
    FROM split
)
SELECT sentence_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY sentence_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM occurrences
