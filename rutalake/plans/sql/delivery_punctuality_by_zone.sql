SELECT zona, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(hora_real) AS BIGINT) AS completed,
  CAST(count(*) FILTER (WHERE hora_real <= hora_programada) AS BIGINT) AS on_time,
  CAST(count(hora_real) - count(*) FILTER (WHERE hora_real <= hora_programada) AS BIGINT) AS late,
  avg((epoch_us(hora_real) - epoch_us(hora_programada)) / 6e7) AS avg_delay_minutes
FROM entregas GROUP BY zona
