WITH r AS (
  SELECT lote_id, recibido, unnest(Records).kinesis.sequenceNumber AS sequence_number FROM lotes_iot
)
SELECT sequence_number, min(lote_id) AS first_lote_id, arg_min(recibido, lote_id) AS first_received,
  CAST(count(*) AS BIGINT) AS deliveries
FROM r GROUP BY sequence_number
