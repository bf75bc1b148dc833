WITH r AS (
  SELECT vehiculo, timestamp FROM distinct_readings WHERE vehiculo IS NOT NULL
), g AS (
  SELECT vehiculo, timestamp,
    (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY vehiculo ORDER BY timestamp))) / 6e7 AS gap
  FROM r
)
SELECT vehiculo, CAST(timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
  max(gap) AS max_gap_minutes, CAST(count(*) FILTER (WHERE gap > 60) AS BIGINT) AS long_gaps
FROM g GROUP BY 1, 2
