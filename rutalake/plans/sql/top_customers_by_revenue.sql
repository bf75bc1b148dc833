SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id_cliente) AS INTEGER) AS rank, id_cliente, orders, revenue
FROM (
  SELECT id_cliente, CAST(count(*) AS BIGINT) AS orders,
    CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM fact WHERE id_cliente IS NOT NULL GROUP BY id_cliente
) WHERE revenue IS NOT NULL
ORDER BY revenue DESC, id_cliente LIMIT 100
