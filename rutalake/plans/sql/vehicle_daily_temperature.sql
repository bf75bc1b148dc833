SELECT vehiculo, CAST(timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
  min(temperatura) AS min_temp, max(temperatura) AS max_temp, avg(temperatura) AS avg_temp,
  CAST(count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS BIGINT) AS critical
FROM distinct_readings GROUP BY 1, 2
