SELECT id_pedido, max(fecha) AS fecha, CAST(count(*) AS BIGINT) AS rows FROM fact
WHERE estado = 'ENTREGADO' AND id_pedido NOT IN (SELECT id_pedido FROM entregas WHERE id_pedido IS NOT NULL)
GROUP BY id_pedido
