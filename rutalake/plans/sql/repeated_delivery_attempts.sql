SELECT id_pedido, CAST(count(*) AS BIGINT) AS attempts, min(hora_programada) AS first_planned,
  max(hora_programada) AS last_planned, bool_or(hora_real IS NOT NULL) AS delivered
FROM entregas GROUP BY id_pedido HAVING count(*) >= 2
