SELECT id_cliente, CAST(count(*) AS BIGINT) AS orders, min(fecha) AS first_order, max(fecha) AS last_order,
  CAST(count(DISTINCT CASE WHEN fecha IS NOT NULL THEN year(fecha) * 100 + month(fecha) END) AS INTEGER) AS active_months
FROM fact WHERE id_cliente IS NOT NULL GROUP BY id_cliente
