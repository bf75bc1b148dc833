WITH r AS (SELECT * FROM distinct_readings WHERE temperatura IS NOT NULL),
s AS (SELECT vehiculo, avg(temperatura) AS m, stddev_samp(temperatura) AS sd, count(*) AS n FROM r GROUP BY 1)
SELECT r.vehiculo, r.timestamp, r.temperatura, r.evento, (r.temperatura - s.m) / s.sd AS z
FROM r JOIN s ON r.vehiculo = s.vehiculo
WHERE s.n >= 2 AND s.sd > 0 AND abs((r.temperatura - s.m) / s.sd) >= 3
