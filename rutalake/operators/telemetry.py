"""Telemetry: message batches -> records -> outcomes, alerts and dead letters.

All operators are stateless column work, so they apply unchanged to batch
and streaming DataFrames.  Redelivered messages (same sequence number in a
later batch) are classified once per delivery and collapse to one alert or
dead letter; the alert id is a hash of the sequence number, so reruns and
replays produce the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rutalake.contracts import MESSAGE_KEYS
from rutalake.functions import messages as M
from rutalake.functions.parsing import parse_decimal, parse_timestamp
from rutalake.session import spread

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds_to_ntz(c: str) -> F.Column:
    """Seconds since 1970-01-01 00:00 UTC (double) as a zone-less timestamp; NULL if out of range."""
    return F.expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, TRY_CAST({c} AS DECIMAL(18, 6)))")


def flatten_batches(batches: DataFrame) -> DataFrame:
    """One row per element of ``Records``; NULL or empty batches give none."""
    exploded = batches.select("lote_id", "recibido", F.posexplode("Records").alias("posicion", "_r"))
    return exploded.select(
        "lote_id",
        F.col("posicion").cast("int").alias("posicion"),
        "recibido",
        F.col("_r.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("_r.kinesis.partitionKey").alias("partition_key"),
        epoch_seconds_to_ntz("_r.kinesis.approximateArrivalTimestamp").alias("arrival"),
        F.col("_r.kinesis.data").alias("data"),
    )


def message_records(messages: DataFrame) -> DataFrame:
    """Records from messages that arrive one per row: (key, value, id, arrival), as a broker delivers them.

    ``value`` holds the message's bytes.  The records have the columns of
    :func:`flatten_batches`, without batch, place and receipt, so both ways in
    give the same alerts and dead letters.
    """
    return messages.select(
        F.lit(None).cast("long").alias("lote_id"), F.lit(None).cast("int").alias("posicion"),
        F.lit(None).cast("timestamp_ntz").alias("recibido"), F.col("id").alias("sequence_number"),
        F.col("key").alias("partition_key"), "arrival", F.translate(F.base64("value"), "\r\n", "").alias("data"),
    )


def _materialise(df: DataFrame, **columns: F.Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The values pass through a one-element generator, which the optimizer does
    not inline into later expressions.  Without it, every later use of a
    decoded payload would repeat the base64 and UTF-8 work, and each field
    taken from the parsed JSON would become a JSON parse of its own.
    """
    bundle = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(bundle)))


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded payload, object flag, six text fields and missing keys."""
    staged = _materialise(records, payload=M.decode_payload(F.col("data")))
    payload = F.col("payload")
    staged = _materialise(staged, _keys=M.object_keys(payload), _fields=M.message_fields(payload))
    obj = F.col("_keys").isNotNull()
    wanted = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    return staged.select(
        *records.columns, "payload",
        obj.alias("is_object"),
        *[F.when(obj, F.col("_fields").getField(k)).alias(k) for k in MESSAGE_KEYS],
        F.when(obj, F.filter(wanted, lambda k: ~F.array_contains(F.col("_keys"), k))).alias("missing_keys"),
    )


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``processed`` to decoded records."""
    out = M.outcome(F.col("payload"), F.col("evento"), F.col("missing_keys"))
    return decoded.withColumn("outcome", out).withColumn(
        "processed", F.col("outcome").isin(*M.PROCESSED_OUTCOMES)
    )


def classified_records(batches: DataFrame) -> DataFrame:
    """Flatten, decode and classify; decoding is spread over all cores."""
    return classify(decode_records(spread(flatten_batches(batches))))


ALERT_FIELDS = ("vehiculo", "timestamp", "temperatura", "latitud", "longitud")
ALERT_COLUMNS = ("alert_id", "sequence_number", *ALERT_FIELDS)


def alert_id(sequence_number: F.Column) -> F.Column:
    """Stable alert id: SHA-256 of the message's sequence number."""
    return F.sha2(sequence_number, 256)


def alerts_from(classified: DataFrame) -> DataFrame:
    """One alert per distinct critical message (redeliveries collapse).

    Deliveries of one message carry the same content; the smallest of them is
    kept so the choice is deterministic.
    """
    alerts = classified.where(F.col("outcome") == M.ALERT)
    one = alerts.groupBy("sequence_number").agg(F.min(F.struct(*ALERT_FIELDS)).alias("_a"))
    return one.select(
        alert_id(F.col("sequence_number")).alias("alert_id"), "sequence_number",
        *[F.col(f"_a.{f}").alias(f) for f in ALERT_FIELDS],
    )


DEAD_LETTER_COLUMNS = ("sequence_number", "partition_key", "data", "reason")


def dead_letters_from(classified: DataFrame) -> DataFrame:
    """One row per distinct failed message with its raw data and reason."""
    failed = classified.where(F.col("outcome").isin(*M.DEAD_LETTER_OUTCOMES))
    one = failed.groupBy("sequence_number").agg(
        F.min(F.struct("partition_key", "data", F.col("outcome").alias("reason"))).alias("_d")
    )
    return one.select("sequence_number", "_d.partition_key", "_d.data", "_d.reason")


def processed_per_batch(batches: DataFrame) -> DataFrame:
    """Per batch: records, processed (ignored or alert), alerts and failed.

    Counting runs as higher-order functions over each batch's own array, so
    records are never exploded or grouped; only whole batch rows may be
    spread over the cores first.
    """
    batches = spread(batches)
    records = F.coalesce(F.col("Records"), F.array())
    payloads = F.transform(records, lambda r: M.decode_payload(r.getField("kinesis").getField("data")))
    parsed = F.transform(payloads, lambda p: F.struct(
        p.alias("p"), M.object_keys(p).alias("k"), M.message_fields(p).getField("evento").alias("e")
    ))
    wanted = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    outcomes = F.transform(parsed, lambda x: M.outcome(
        x.getField("p"), x.getField("e"),
        F.when(x.getField("k").isNotNull(), F.filter(wanted, lambda k: ~F.array_contains(x.getField("k"), k))),
    ))
    counted = batches.select("lote_id", outcomes.alias("_o")).select(
        "lote_id",
        F.size("_o").cast("int").alias("records"),
        F.size(F.filter("_o", lambda o: o.isin(*M.PROCESSED_OUTCOMES))).cast("int").alias("processed"),
        F.size(F.filter("_o", lambda o: o == M.ALERT)).cast("int").alias("alerts"),
    )
    return counted.withColumn("failed", (F.col("records") - F.col("processed")).cast("int"))


def processed_totals(per_batch: DataFrame) -> DataFrame:
    return per_batch.agg(
        F.count(F.lit(1)).alias("batches"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("records", "processed", "alerts", "failed")],
    )


def alert_positions(alerts: DataFrame, *others: str) -> DataFrame:
    """Typed alert measurements: decimals rounded half away from zero, parsed time; ``others`` stay as they are."""
    return alerts.select(
        *others,
        "sequence_number", "vehiculo",
        parse_timestamp("timestamp", allow_z=True).alias("reading_time"),
        parse_decimal("temperatura", 9, 2).alias("temperatura"),
        parse_decimal("latitud", 9, 6).alias("latitud"),
        parse_decimal("longitud", 9, 6).alias("longitud"),
    )


def lookup_alerts(alerts: DataFrame, ids: DataFrame) -> DataFrame:
    """Alerts whose message is requested, each once; a semi join needs no dedup of requests."""
    return alerts.join(ids.select("sequence_number"), "sequence_number", "left_semi").select(*ALERT_COLUMNS)


def alerts_per_vehicle_day(positions: DataFrame) -> DataFrame:
    return positions.groupBy("vehiculo", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("temperatura").alias("max_temperature")
    )


def distinct_messages(classified: DataFrame) -> DataFrame:
    """One delivery per sequence number (the smallest batch and position)."""
    cols = [c for c in classified.columns if c not in ("lote_id", "posicion", "sequence_number")]
    one = classified.groupBy("sequence_number").agg(
        F.min(F.struct("lote_id", "posicion", *cols)).alias("_m")
    )
    return one.select("sequence_number", "_m.*")


def late_messages(classified: DataFrame, threshold_hours: float = 1.0) -> DataFrame:
    """Messages read more than ``threshold_hours`` before they arrived, per truck and arrival day."""
    msgs = distinct_messages(classified).withColumn(
        "_read", parse_timestamp("timestamp", allow_z=True)
    ).where(F.col("_read").isNotNull())
    lag_h = F.expr("timestampdiff(MICROSECOND, _read, arrival)") / F.lit(3.6e9)
    late = msgs.withColumn("_lag", lag_h).where(F.col("_lag") > threshold_hours)
    return late.groupBy("vehiculo", F.to_date("arrival").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("late"), F.max("_lag").alias("max_lag_hours")
    )


def _plain_number(c: str) -> F.Column:
    """Double as plain decimal text that reads back as the same double.

    Very large and very small numbers have an exponent in their shortest
    text; their digits are kept and the point is moved instead.
    """
    shortest = F.col(c).cast("string")
    exponent = F.regexp_extract(shortest, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_extract(shortest, r"([\d.]+)E", 1), r"\.|\.?0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0"),
                     F.when(F.length(digits) > exponent + 1, F.concat(F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))).otherwise(""))
    sign = F.when(F.col(c) < 0, "-").otherwise("")
    return F.when(exponent.isNull(), shortest).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Sensor rows as stream messages: JSON of text values keyed by truck, and its base64."""
    values = F.struct(
        F.col("vehiculo").alias("vehiculo"),
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        _plain_number("latitud").alias("latitud"),
        _plain_number("longitud").alias("longitud"),
        _plain_number("temperatura").alias("temperatura"),
        F.col("evento").alias("evento"),
    )
    payload = F.to_json(values, {"ignoreNullFields": "false"})
    return readings.select(F.col("vehiculo").alias("partition_key"), payload.alias("payload")).withColumn(
        "data", F.regexp_replace(F.base64(F.encode("payload", "UTF-8")), r"[\r\n]", "")
    )
