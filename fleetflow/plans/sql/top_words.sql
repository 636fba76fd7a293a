-- The twenty most frequent words; ties by word in code-point order.
WITH split AS (
    SELECT list_filter(regexp_split_to_array(sentence, '[ \t\r\n]+'), lambda w: w <> '') AS words
    FROM sentences WHERE sentence IS NOT NULL
), words AS (
    SELECT unnest(words) AS word FROM split
), counted AS (
    SELECT word, count(*) AS n FROM words GROUP BY word
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
    FROM counted
)
SELECT rank, word, n FROM ranked WHERE rank <= 20
