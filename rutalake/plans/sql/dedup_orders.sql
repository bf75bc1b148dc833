SELECT DISTINCT id_pedido, id_cliente, id_producto, fecha, monto, estado FROM parsed_orders
