-- Sessions of valid readings per device in arrival order, split at gaps over 30 minutes.
WITH valid AS ({valid_readings}), marked AS (
    SELECT deviceid, arrived_at, part, msg_offset, pos,
           CASE WHEN lag(arrived_at) OVER w IS NULL
                  OR epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) > 1800 * 1000000
                THEN 1 ELSE 0 END AS is_start
    FROM valid
    WINDOW w AS (PARTITION BY deviceid ORDER BY arrived_at, part, msg_offset, pos)
), numbered AS (
    SELECT deviceid, arrived_at,
           sum(is_start) OVER (PARTITION BY deviceid ORDER BY arrived_at, part, msg_offset, pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM marked
)
SELECT deviceid, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
       count(*) AS readings
FROM numbered GROUP BY deviceid, session
