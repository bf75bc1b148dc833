SELECT lote_id, CAST(pos - 1 AS INTEGER) AS posicion, recibido,
  Records[pos].kinesis.sequenceNumber AS sequence_number, Records[pos].kinesis.partitionKey AS partition_key,
  CAST(TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST(round(Records[pos].kinesis.approximateArrivalTimestamp * 1e6) AS BIGINT)) AS TIMESTAMP) AS arrival,
  Records[pos].kinesis.data AS data
FROM (SELECT *, generate_subscripts(Records, 1) AS pos FROM lotes_iot WHERE len(Records) > 0)
