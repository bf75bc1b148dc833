WITH d AS (SELECT *, row_number() OVER () AS rid FROM entregas WHERE vehiculo IS NOT NULL AND hora_real IS NOT NULL),
c AS (SELECT * FROM distinct_readings WHERE evento = 'TEMP_CRITICA')
SELECT d.id_pedido, d.hora_programada, d.vehiculo, CAST(count(*) AS BIGINT) AS critical_readings,
  max(c.temperatura) AS max_temperature
FROM d JOIN c ON d.vehiculo = c.vehiculo
  AND c.timestamp >= d.hora_programada - INTERVAL 24 HOUR AND c.timestamp <= d.hora_real
GROUP BY d.rid, d.id_pedido, d.hora_programada, d.vehiculo
