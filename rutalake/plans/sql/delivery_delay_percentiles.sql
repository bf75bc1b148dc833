SELECT zona, CAST(count(*) AS BIGINT) AS n,
  quantile_cont((epoch_us(hora_real) - epoch_us(hora_programada)) / 6e7, 0.5) AS p50_delay_minutes,
  quantile_cont((epoch_us(hora_real) - epoch_us(hora_programada)) / 6e7, 0.9) AS p90_delay_minutes
FROM entregas WHERE hora_real IS NOT NULL GROUP BY zona
