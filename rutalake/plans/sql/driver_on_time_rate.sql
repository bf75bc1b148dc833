SELECT conductor, CAST(count(hora_real) AS BIGINT) AS completed,
  CAST(count(*) FILTER (WHERE hora_real <= hora_programada) AS BIGINT) AS on_time,
  CASE WHEN count(hora_real) > 0 THEN count(*) FILTER (WHERE hora_real <= hora_programada) / count(hora_real) END AS on_time_rate,
  CAST(count(DISTINCT vehiculo) AS BIGINT) AS vehicles
FROM entregas WHERE conductor IS NOT NULL GROUP BY conductor
