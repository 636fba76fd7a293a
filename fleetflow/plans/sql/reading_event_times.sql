-- Event time of every reading with a timestamp read. Accepted forms, matching
-- the whole text: ISO date T time with an optional 1-9 digit fraction (kept to
-- the microsecond) and Z or +hh:mm/-hh:mm; 'yyyy-MM-dd HH:mm:ss' as UTC; 1 to
-- 15 digits as epoch milliseconds. Anything else, or an impossible value, is null.
WITH readings AS ({default_on_error}), texts AS (
    SELECT part, msg_offset, pos, deviceid, "timestamp" AS ts,
           CASE WHEN ends_with("timestamp", 'Z') THEN 0
                ELSE (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                     * (TRY_CAST(substr("timestamp", -5, 2) AS INTEGER) * 3600
                        + TRY_CAST(substr("timestamp", -2, 2) AS INTEGER) * 60) END AS offset_s,
           TRY_CAST(substr("timestamp", -5, 2) AS INTEGER) AS off_h,
           TRY_CAST(substr("timestamp", -2, 2) AS INTEGER) AS off_m
    FROM readings WHERE fields_read >= 1
)
SELECT part, msg_offset, pos, deviceid, ts AS "timestamp",
       CASE
         WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN
           CASE WHEN ends_with(ts, 'Z') OR (off_h <= 23 AND off_m <= 59) THEN
             make_timestamp(epoch_us(try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                            + CAST(rpad(regexp_extract(ts, '^.{19}\.(\d{1,6})', 1), 6, '0') AS BIGINT)
                            - CAST(offset_s AS BIGINT) * 1000000)
           END
         WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN
           try_strptime(ts, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(ts, '\d{1,15}') THEN epoch_ms(CAST(ts AS BIGINT))
       END AS event_time
FROM texts
