-- Each device's most frequent cell of 1/100 degree; ties to the smaller cell.
WITH valid AS ({valid_readings}), cells AS (
    SELECT deviceid, CAST(floor(latitude * 100.0) AS INTEGER) AS cell_lat,
           CAST(floor(longitude * 100.0) AS INTEGER) AS cell_lon, count(*) AS cell_readings
    FROM valid GROUP BY ALL
), ranked AS (
    SELECT *, sum(cell_readings) OVER (PARTITION BY deviceid) AS total_readings,
           row_number() OVER (PARTITION BY deviceid
                              ORDER BY cell_readings DESC, cell_lat, cell_lon) AS rn
    FROM cells
)
SELECT deviceid, cell_lat, cell_lon, cell_readings, CAST(total_readings AS BIGINT) AS total_readings
FROM ranked WHERE rn = 1
