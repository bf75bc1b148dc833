WITH d AS (SELECT vehiculo, count(*) AS deliveries FROM entregas WHERE vehiculo IS NOT NULL GROUP BY 1),
r AS (
  SELECT vehiculo, count(*) AS readings, count(*) FILTER (WHERE evento = 'TEMP_CRITICA') AS critical,
    min(timestamp) AS first_reading, max(timestamp) AS last_reading
  FROM distinct_readings WHERE vehiculo IS NOT NULL GROUP BY 1
)
SELECT COALESCE(d.vehiculo, r.vehiculo) AS vehiculo, CAST(COALESCE(deliveries, 0) AS BIGINT) AS deliveries,
  CAST(COALESCE(readings, 0) AS BIGINT) AS readings, CAST(COALESCE(critical, 0) AS BIGINT) AS critical,
  first_reading, last_reading
FROM d FULL JOIN r ON d.vehiculo = r.vehiculo
