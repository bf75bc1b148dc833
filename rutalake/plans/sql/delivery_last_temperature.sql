WITH d AS (SELECT id_pedido, hora_real, vehiculo FROM entregas WHERE hora_real IS NOT NULL AND vehiculo IS NOT NULL),
i AS (SELECT vehiculo, timestamp, max(temperatura) AS temperatura FROM sensores WHERE temperatura IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT d.id_pedido, d.hora_real, d.vehiculo, i.timestamp AS reading_time, i.temperatura
  FROM d ASOF LEFT JOIN i ON d.vehiculo = i.vehiculo AND d.hora_real >= i.timestamp
)
SELECT *, (epoch_us(hora_real) - epoch_us(reading_time)) / 6e7 AS lag_minutes FROM j
