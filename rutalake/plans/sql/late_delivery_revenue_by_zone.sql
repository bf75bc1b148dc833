WITH late AS (SELECT DISTINCT id_pedido FROM entregas WHERE hora_real > hora_programada),
f AS (SELECT s.*, l.id_pedido IS NOT NULL AS is_late FROM star s LEFT JOIN late l ON s.id_pedido = l.id_pedido),
g AS (
  SELECT zona, CAST(count(*) AS BIGINT) AS orders,
    CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue,
    CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_orders,
    CAST(sum(CASE WHEN is_late THEN CAST(monto AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS late_revenue
  FROM f GROUP BY zona
)
SELECT *, CASE WHEN revenue IS NOT NULL AND revenue <> 0
  THEN CAST(late_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS late_share FROM g
