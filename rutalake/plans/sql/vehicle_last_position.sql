SELECT vehiculo, timestamp, latitud, longitud, temperatura FROM (
  SELECT *, row_number() OVER (PARTITION BY vehiculo
    ORDER BY timestamp DESC, latitud DESC, longitud DESC, temperatura DESC NULLS LAST) AS r
  FROM sensores WHERE latitud IS NOT NULL AND longitud IS NOT NULL
) WHERE r = 1
