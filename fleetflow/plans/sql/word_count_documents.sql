-- Running word count over the documents, in (doc_id, pos) order.
WITH split AS (
    SELECT doc_id,
           list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda w: w <> '') AS words
    FROM documents WHERE text IS NOT NULL
), occurrences AS (
    SELECT doc_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
           unnest(words) AS word
    FROM split
)
SELECT doc_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM occurrences
