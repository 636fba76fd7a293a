-- Words are maximal runs of characters other than ASCII space, tab, CR and LF.
WITH split AS (
    SELECT sentence_id,
           list_filter(regexp_split_to_array(sentence, '[ \t\r\n]+'), lambda w: w <> '') AS words
    FROM sentences WHERE sentence IS NOT NULL
)
SELECT sentence_id, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
       unnest(words) AS word
FROM split
