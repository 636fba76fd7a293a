-- Topic records whose value is present but not well-formed UTF-8.
SELECT topic_part, topic_offset,
       CASE WHEN record_key IS NOT NULL THEN decode(record_key) END AS record_key,
       CAST(octet_length(record_value) AS INTEGER) AS value_bytes
FROM topic_records
WHERE topic = 'device' AND record_value IS NOT NULL AND try(decode(record_value)) IS NULL
