WITH r AS (
  SELECT id_cliente, CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM fact WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING revenue IS NOT NULL
), c AS (
  SELECT id_cliente, revenue,
    row_number() OVER (ORDER BY revenue DESC, id_cliente) AS rank,
    sum(revenue) OVER (ORDER BY revenue DESC, id_cliente ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    sum(revenue) OVER () AS total
  FROM r
)
SELECT CAST(rank AS BIGINT) AS rank, id_cliente, revenue,
  CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
  CAST(running - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 AS in_top_80
FROM c
