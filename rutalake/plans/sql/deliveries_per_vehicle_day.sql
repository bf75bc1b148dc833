SELECT vehiculo, CAST(hora_programada AS DATE) AS day, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(DISTINCT conductor) AS BIGINT) AS drivers, CAST(count(hora_real) AS BIGINT) AS completed
FROM entregas WHERE vehiculo IS NOT NULL GROUP BY 1, 2
