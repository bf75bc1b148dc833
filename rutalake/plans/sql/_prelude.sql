-- Shared views: typed, deduplicated sales tables and the star join, as DuckDB SQL.
parsed_orders AS (
  SELECT id_pedido, id_cliente, id_producto,
    CASE WHEN regexp_matches(fecha, '^\s*\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?(?:[+-]\d{2}:\d{2})?\s*$')
      THEN TRY_CAST(regexp_extract(fecha, '^\s*(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
           COALESCE(NULLIF(regexp_extract(fecha, '^\s*\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00')
           AS TIMESTAMP) END AS fecha,
    CASE WHEN regexp_matches(monto, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
      THEN TRY_CAST(regexp_replace(monto, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS monto,
    estado,
    (monto IS NOT NULL AND NOT regexp_matches(monto, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')) AS non_numeric
  FROM pedidos
),
typed_orders AS (
  SELECT id_pedido, id_cliente, id_producto, fecha, monto, estado, bool_or(non_numeric) AS non_numeric
  FROM parsed_orders GROUP BY ALL
),
fact AS (
  SELECT id_pedido, id_cliente, id_producto, fecha, monto, estado FROM typed_orders
  WHERE id_pedido IS NOT NULL AND NOT COALESCE(monto <= 0, false) AND NOT non_numeric
),
typed_products AS (
  SELECT DISTINCT id_producto, categoria,
    CASE WHEN regexp_matches(precio, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
      THEN TRY_CAST(regexp_replace(precio, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS precio,
    tipo_entrega
  FROM catalogo
),
typed_customers AS (SELECT DISTINCT id_cliente, nombre, zona, tipo_cliente FROM clientes),
dim_customer AS (SELECT * FROM typed_customers WHERE id_cliente IS NOT NULL),
dim_product AS (SELECT * FROM typed_products WHERE id_producto IS NOT NULL),
star AS (
  SELECT f.id_pedido, f.id_cliente, f.id_producto, f.fecha, f.monto, f.estado,
    c.nombre, c.zona, c.tipo_cliente, p.categoria, p.precio, p.tipo_entrega,
    CAST(year(f.fecha) AS INTEGER) AS anio, CAST(month(f.fecha) AS INTEGER) AS mes,
    CAST(day(f.fecha) AS INTEGER) AS dia, CAST(hour(f.fecha) AS INTEGER) AS hora,
    CAST(dayofweek(f.fecha) + 1 AS INTEGER) AS dia_semana
  FROM fact f
  LEFT JOIN dim_customer c ON f.id_cliente = c.id_cliente
  LEFT JOIN dim_product p ON f.id_producto = p.id_producto
),
distinct_readings AS (SELECT DISTINCT * FROM sensores)
