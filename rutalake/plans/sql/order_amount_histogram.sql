WITH b AS (
  SELECT monto, CAST(floor(log10(monto)) AS INTEGER) AS g FROM fact WHERE monto IS NOT NULL AND monto > 0
), c AS (
  SELECT monto, CASE WHEN pow(10.0, g + 1) <= monto THEN g + 1 WHEN pow(10.0, g) > monto THEN g - 1 ELSE g END AS band FROM b
)
SELECT band, pow(10.0, band) AS lower_bound, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM c GROUP BY band
