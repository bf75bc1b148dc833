WITH m AS (
  SELECT zona, anio, mes, anio * 12 + mes - 1 AS k,
    CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM star WHERE anio IS NOT NULL AND mes IS NOT NULL GROUP BY zona, anio, mes
)
SELECT a.zona, a.anio, a.mes, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
    THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.zona IS NOT DISTINCT FROM b.zona AND a.k = b.k + 1
