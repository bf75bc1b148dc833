SELECT categoria, tipo_entrega, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(CAST(monto AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM star GROUP BY categoria, tipo_entrega
