WITH m AS (
  SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
    CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM fact WHERE fecha IS NOT NULL GROUP BY 1, 2
)
SELECT anio, mes, revenue,
  CAST(sum(COALESCE(revenue, 0)) OVER (ORDER BY anio, mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM m
