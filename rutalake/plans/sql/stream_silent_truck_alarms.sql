WITH a AS (
  SELECT DISTINCT r.kinesis.partitionKey AS vehiculo,
    make_timestamp(CAST(round(r.kinesis.approximateArrivalTimestamp * 1000000) AS BIGINT)) AS t
  FROM (SELECT unnest(Records) AS r FROM lotes_iot)
), n AS (
  SELECT *, lead(t) OVER (PARTITION BY vehiculo ORDER BY t) AS next, max(t) OVER () AS latest
  FROM a WHERE vehiculo IS NOT NULL AND t IS NOT NULL
)
SELECT vehiculo, t AS last_arrival, t + INTERVAL 24 HOUR AS alarm_time
FROM n WHERE latest > t + INTERVAL 24 HOUR AND (next IS NULL OR next > t + INTERVAL 24 HOUR)
