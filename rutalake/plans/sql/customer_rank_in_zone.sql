WITH r AS (
  SELECT id_cliente, CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM fact WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING revenue IS NOT NULL
), placed AS (
  SELECT DISTINCT c.zona, r.id_cliente, r.revenue FROM r JOIN dim_customer c ON r.id_cliente = c.id_cliente
)
SELECT zona, id_cliente, revenue,
  CAST(rank() OVER (PARTITION BY zona ORDER BY revenue DESC) AS INTEGER) AS zone_rank,
  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY zona) AS DOUBLE) AS zone_share
FROM placed
