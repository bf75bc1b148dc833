SELECT zona, CAST(hour(hora_programada) AS INTEGER) AS hora, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(hora_real) AS BIGINT) AS completed,
  CAST(count(*) FILTER (WHERE hora_real > hora_programada) AS BIGINT) AS late
FROM entregas GROUP BY 1, 2
