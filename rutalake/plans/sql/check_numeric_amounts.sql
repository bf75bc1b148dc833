SELECT monto AS monto_text, CAST(count(*) AS BIGINT) AS rows FROM pedidos
WHERE monto IS NOT NULL AND NOT regexp_matches(monto, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
GROUP BY monto
