SELECT zona, categoria, grouping(zona) = 1 AS all_zones, grouping(categoria) = 1 AS all_categories,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM star GROUP BY CUBE (zona, categoria)
