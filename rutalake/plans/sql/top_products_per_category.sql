WITH r AS (
  SELECT id_producto, CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
  FROM fact WHERE id_producto IS NOT NULL GROUP BY id_producto HAVING revenue IS NOT NULL
), placed AS (
  SELECT DISTINCT p.categoria, r.id_producto, r.revenue FROM r JOIN dim_product p ON r.id_producto = p.id_producto
)
SELECT categoria, CAST(rank AS INTEGER) AS rank, id_producto, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY categoria ORDER BY revenue DESC, id_producto) AS rank FROM placed
) WHERE rank <= 5
