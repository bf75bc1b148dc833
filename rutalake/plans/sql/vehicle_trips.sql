WITH r AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY vehiculo ORDER BY timestamp) AS prev FROM distinct_readings
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR timestamp > prev + INTERVAL 30 MINUTE THEN timestamp END)
    OVER (PARTITION BY vehiculo ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_start
  FROM r
)
SELECT vehiculo, trip_start, max(timestamp) AS trip_end, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS BIGINT) AS critical
FROM s GROUP BY vehiculo, trip_start
