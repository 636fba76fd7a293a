-- Total occurrences of each word over all sentences.
WITH split AS (
    SELECT list_filter(regexp_split_to_array(sentence, '[ \t\r\n]+'), lambda w: w <> '') AS words
    FROM sentences WHERE sentence IS NOT NULL
), words AS (
    SELECT unnest(words) AS word FROM split
)
SELECT word, count(*) AS n FROM words GROUP BY word
