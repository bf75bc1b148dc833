SELECT CAST(floor(CAST(latitud AS DECIMAL(12,6)) * 10) AS INTEGER) AS lat_cell,
  CAST(floor(CAST(longitud AS DECIMAL(12,6)) * 10) AS INTEGER) AS lon_cell,
  CAST(count(*) AS BIGINT) AS critical_readings, CAST(count(DISTINCT vehiculo) AS BIGINT) AS vehicles
FROM distinct_readings WHERE evento = 'TEMP_CRITICA' AND latitud IS NOT NULL AND longitud IS NOT NULL
GROUP BY 1, 2
