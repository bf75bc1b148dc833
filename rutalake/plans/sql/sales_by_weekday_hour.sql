SELECT dia_semana, hora, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM (SELECT f.*, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, CAST(hour(fecha) AS INTEGER) AS hora, CAST(dayofweek(fecha) + 1 AS INTEGER) AS dia_semana FROM fact f) GROUP BY dia_semana, hora
