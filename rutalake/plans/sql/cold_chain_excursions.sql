WITH i AS (
  SELECT vehiculo, timestamp, bool_or(evento = 'TEMP_CRITICA') AS crit,
    count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS n,
    max(CASE WHEN evento = 'TEMP_CRITICA' THEN temperatura END) AS peak
  FROM distinct_readings GROUP BY 1, 2
), m AS (
  SELECT *, max(CASE WHEN NOT COALESCE(crit, false) THEN timestamp END)
    OVER (PARTITION BY vehiculo ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok
  FROM i
)
SELECT vehiculo, min(timestamp) AS start_time, max(timestamp) AS end_time, CAST(sum(n) AS BIGINT) AS readings,
  max(peak) AS max_temp
FROM m WHERE crit GROUP BY vehiculo, last_ok
