WITH p AS (
  SELECT vehiculo, CAST(timestamp AS DATE) AS day, latitud, longitud,
    lag(latitud) OVER w AS plat, lag(longitud) OVER w AS plon
  FROM distinct_readings WHERE latitud IS NOT NULL AND longitud IS NOT NULL
  WINDOW w AS (PARTITION BY vehiculo, CAST(timestamp AS DATE) ORDER BY timestamp, latitud, longitud)
), k AS (
  SELECT *, pow(sin(radians(latitud - plat) / 2), 2)
    + cos(radians(plat)) * cos(radians(latitud)) * pow(sin(radians(longitud - plon) / 2), 2) AS a
  FROM p
)
SELECT vehiculo, day, CAST(count(*) AS BIGINT) AS positions,
  COALESCE(sum(2 * 6371.0 * asin(sqrt(CASE WHEN a > 1.0 THEN 1.0 ELSE a END))), 0.0) AS distance_km
FROM k GROUP BY 1, 2
