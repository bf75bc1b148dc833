SELECT 'pedidos.id_cliente->clientes.id_cliente' AS relation, id_cliente AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM pedidos WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM clientes WHERE id_cliente IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'pedidos.id_producto->catalogo.id_producto', id_producto, CAST(count(*) AS BIGINT)
FROM pedidos WHERE id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM catalogo WHERE id_producto IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'entregas.id_pedido->pedidos.id_pedido', id_pedido, CAST(count(*) AS BIGINT)
FROM entregas WHERE id_pedido IS NOT NULL AND id_pedido NOT IN (SELECT id_pedido FROM pedidos WHERE id_pedido IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'sensores.vehiculo->entregas.vehiculo', vehiculo, CAST(count(*) AS BIGINT)
FROM sensores WHERE vehiculo IS NOT NULL AND vehiculo NOT IN (SELECT vehiculo FROM entregas WHERE vehiculo IS NOT NULL) GROUP BY 2
