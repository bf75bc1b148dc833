SELECT 'clientes' AS table_name, id_cliente AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM typed_customers WHERE id_cliente IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'catalogo', id_producto, CAST(count(*) AS BIGINT) FROM typed_products WHERE id_producto IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'pedidos', id_pedido, CAST(count(*) AS BIGINT) FROM typed_orders WHERE id_pedido IS NOT NULL GROUP BY 2 HAVING count(*) > 1
