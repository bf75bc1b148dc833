-- All pairs of an excursion and a truck that was seen in the hour before it.
WITH i AS (
  SELECT vehiculo, timestamp, COALESCE(bool_or(evento = 'TEMP_CRITICA'), false) AS crit
  FROM distinct_readings GROUP BY 1, 2
), m AS (
  SELECT *, max(CASE WHEN NOT crit THEN timestamp END)
    OVER (PARTITION BY vehiculo ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok
  FROM i
), e AS (
  SELECT vehiculo, min(timestamp) AS start_time FROM m WHERE crit GROUP BY vehiculo, last_ok
), seen AS (
  SELECT e.vehiculo, e.start_time, p.vehiculo AS other,
    max(struct_pack(t := p.timestamp, lat := p.latitud, lon := p.longitud)) AS q
  FROM e JOIN distinct_readings p ON p.timestamp BETWEEN e.start_time - INTERVAL 1 HOUR AND e.start_time
    AND p.latitud IS NOT NULL AND p.longitud IS NOT NULL
  GROUP BY 1, 2, 3
), d AS (
  SELECT a.vehiculo, a.start_time, b.other, b.q.t AS seen_at, pow(sin(radians(b.q.lat - a.q.lat) / 2), 2)
    + cos(radians(a.q.lat)) * cos(radians(b.q.lat)) * pow(sin(radians(b.q.lon - a.q.lon) / 2), 2) AS h
  FROM seen a JOIN seen b ON a.vehiculo = b.vehiculo AND a.start_time = b.start_time
  WHERE a.other = a.vehiculo AND b.other <> b.vehiculo
), best AS (
  SELECT vehiculo, start_time, min(struct_pack(km := 2 * 6371.0 * asin(sqrt(least(h, 1.0))), code := other, t := seen_at)) AS r
  FROM d GROUP BY 1, 2
)
SELECT e.vehiculo, e.start_time, r.code AS relief_vehicle, r.km AS distance_km, r.t AS seen_at
FROM e LEFT JOIN best USING (vehiculo, start_time)
