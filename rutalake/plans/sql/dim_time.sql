SELECT DISTINCT fecha, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
  CAST(day(fecha) AS INTEGER) AS dia, CAST(hour(fecha) AS INTEGER) AS hora,
  CAST(dayofweek(fecha) + 1 AS INTEGER) AS dia_semana
FROM fact WHERE fecha IS NOT NULL
