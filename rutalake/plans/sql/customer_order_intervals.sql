WITH t AS (SELECT DISTINCT id_cliente, fecha FROM fact WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL),
d AS (
  SELECT id_cliente, epoch_us(fecha) - epoch_us(lag(fecha) OVER (PARTITION BY id_cliente ORDER BY fecha)) AS us FROM t
)
SELECT id_cliente, CAST(count(*) AS BIGINT) AS intervals, avg(us / 3.6e9) AS mean_hours,
  median(us / 3.6e9) AS median_hours, max(us / 3.6e9) AS max_hours
FROM d WHERE us IS NOT NULL GROUP BY id_cliente
