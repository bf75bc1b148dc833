-- Every day is compared at its start and at each loading with all deliveries of the truck.
WITH d AS (
  SELECT vehiculo, hora_programada - INTERVAL 24 HOUR AS s, hora_real AS e
  FROM entregas WHERE vehiculo IS NOT NULL AND hora_real >= hora_programada - INTERVAL 24 HOUR
), days AS (
  SELECT DISTINCT vehiculo, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS t FROM d
), instants AS (
  SELECT vehiculo, CAST(t AS TIMESTAMP) AS t FROM days UNION SELECT vehiculo, s FROM d
), counted AS (
  SELECT i.vehiculo, CAST(i.t AS DATE) AS day, i.t, count(d.s) AS n
  FROM instants i LEFT JOIN d ON d.vehiculo = i.vehiculo AND i.t BETWEEN d.s AND d.e
  GROUP BY 1, 2, 3
)
SELECT vehiculo, day, CAST(max(n) AS BIGINT) AS peak, arg_min(t, struct_pack(n := -n, t := t)) AS peak_time
FROM counted GROUP BY 1, 2
