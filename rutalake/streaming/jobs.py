"""Structured Streaming jobs over delivered message batches.

Batches arrive as Parquet files in a folder (one file or more per delivery)
and are read with the declared envelope schema.  Every job writes through
``foreachBatch`` into one folder per micro-batch id (``batch_id=<n>``),
overwriting it, so a micro-batch replayed after a restart replaces its own
output instead of adding to it; together with the checkpoint this gives
exactly-once results.

Stateful reports run in update mode and write each micro-batch's changed
rows; the current state is the newest change per key.  Deduplication of
redelivered messages keeps one state entry per message id.  By default
there is no watermark: late readings must never be dropped, so the state
store grows with the number of distinct messages (use the RocksDB state
store provider).  A source that redelivers only within a known horizon (its
retention period) can pass ``redelivery_horizon``: duplicates are then
recognised within that time of the batch's receipt, and state older than the
horizon is released.  A batch that itself arrives later than the horizon is
dropped with its alerts, so the horizon must exceed any delay of delivery.  Reading times play no part in it, so late readings
still count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake import contracts as C
from rutalake.functions import messages as M
from rutalake.functions.parsing import parse_number, parse_timestamp
from rutalake.operators import telemetry as T
from rutalake.operators.sequences import gap_runs
from rutalake.session import spread
from rutalake.sources.keyed import write_keyed


def batch_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the batch files of ``folder`` matching ``pattern``, schema declared.

    ``fmt`` is any file source with the envelope layout, such as ``parquet``
    or ``json`` (one envelope object per line); a batch without ``Records``
    reads as NULL and yields no records.
    """
    reader = spark.readStream.format(fmt).schema(C.LOTES_IOT).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def unique_messages(records: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """One record per sequence number across micro-batches.

    With ``redelivery_horizon`` (such as ``"24 hours"``) deduplication keeps
    state only for that long after a batch's receipt time; without it, state
    is kept for every message ever seen.
    """
    if redelivery_horizon is None:
        return records.dropDuplicates(["sequence_number"])
    received = records.withColumn("_received", F.col("recibido").cast("timestamp"))
    return (
        received.withWatermark("_received", redelivery_horizon)
        .dropDuplicatesWithinWatermark(["sequence_number"])
        .drop("_received")
    )


@dataclass
class StreamRun:
    """Outcome of running a streaming job until its input is consumed."""

    output: str
    progress: list = field(default_factory=list)


def run_available(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> list:
    """Stream what is there into ``write`` and stop; returns the progress of each micro-batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query, reports, ended = writer.start(), {}, False
    while not ended:  # a query remembers its last reports only
        ended = query.awaitTermination(1)
        reports.update({report["batchId"]: report for report in query.recentProgress})
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return [reports[batch_id] for batch_id in sorted(reports)]


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Union of every micro-batch folder written under ``root``."""
    return spark.read.parquet(root).select(*columns)


# ---------------------------------------------------------------- alerts


def run_alert_stream(stream: DataFrame, out_root: str, checkpoint: str,
                     redelivery_horizon: str | None = None) -> StreamRun:
    """Classify every record; append alerts and dead letters, one message once.

    Per micro-batch counts of records, processed records and alerts (before
    deduplication, so redeliveries count) are published as observed metrics
    named ``records`` in the query progress.  A failing sink write fails the
    query.
    """
    classified = T.classified_records(stream)
    observed = classified.observe(
        "records",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("processed")).alias("processed"),
        F.count_if(F.col("outcome") == M.ALERT).alias("alerts"),
    )
    unique = unique_messages(observed, redelivery_horizon)
    alerts_root, dead_root = os.path.join(out_root, "alerts"), os.path.join(out_root, "dead_letters")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            alerts = batch.where(F.col("outcome") == M.ALERT).select(
                T.alert_id(F.col("sequence_number")).alias("alert_id"), "sequence_number", *T.ALERT_FIELDS
            )
            write_keyed(alerts, _batch_dir(alerts_root, batch_id), "alert_id")
            dead = batch.where(F.col("outcome").isin(*M.DEAD_LETTER_OUTCOMES)).select(
                "sequence_number", "partition_key", "data", F.col("outcome").alias("reason")
            )
            dead.write.mode("overwrite").parquet(_batch_dir(dead_root, batch_id))
        finally:
            batch.unpersist()

    progress = run_available(unique, write, checkpoint)
    return StreamRun(out_root, progress)


def read_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_root, "alerts"), T.ALERT_COLUMNS)


def read_dead_letters(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_root, "dead_letters"), T.DEAD_LETTER_COLUMNS)


# ---------------------------------------------------------------- messages one per row


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages (key, value, id, arrival) from the Parquet files that a broker export leaves in ``folder``."""
    return spark.readStream.schema(C.BROKER_MESSAGES).parquet(folder)


def run_message_alerts(messages: DataFrame, out_root: str, checkpoint: str) -> StreamRun:
    """Store alerts and dead letters from messages that arrive one per row, each message once.

    ``messages`` has the columns key, value, id and arrival.  Each
    micro-batch writes the messages that are new or whose earliest arrival
    has changed; :func:`read_message_alerts` returns the newest of these.
    """
    classified = T.classify(T.decode_records(spread(T.message_records(messages))))
    content = F.min(F.struct("outcome", "partition_key", "data", *T.ALERT_FIELDS)).alias("_m")
    distinct = classified.where(F.col("outcome") != M.IGNORED).groupBy("sequence_number").agg(
        F.min("arrival").alias("arrival"), content).select("sequence_number", "arrival", "_m.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_batch", F.lit(batch_id).cast("long")).persist()
        try:
            batch.where(F.col("outcome") == M.ALERT).select(
                T.alert_id(F.col("sequence_number")).alias("alert_id"), "sequence_number", *T.ALERT_FIELDS, "arrival", "_batch",
            ).write.mode("overwrite").parquet(_batch_dir(os.path.join(out_root, "alerts"), batch_id))
            batch.where(F.col("outcome") != M.ALERT).select(
                F.col("sequence_number").alias("id"), F.col("partition_key").alias("key"),
                F.try_to_binary("data", F.lit("base64")).alias("value"), F.col("outcome").alias("reason"), "_batch",
            ).write.mode("overwrite").parquet(_batch_dir(os.path.join(out_root, "dead_letters"), batch_id))
        finally:
            batch.unpersist()

    return StreamRun(out_root, run_available(distinct, write, checkpoint, output_mode="update"))


def read_message_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_state(spark, os.path.join(out_root, "alerts"), ["alert_id", "sequence_number"], [*T.ALERT_FIELDS, "arrival"])


def read_message_dead_letters(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_state(spark, os.path.join(out_root, "dead_letters"), ["id"], ["key", "value", "reason"])


# ---------------------------------------------------------------- archive of readings


def run_archive(stream: DataFrame, out_root: str, checkpoint: str, redelivery_horizon: str | None = None) -> StreamRun:
    """Append every readable message once as a typed reading, split by the day it was read.

    A value that is absent or cannot be parsed is NULL and its row stays; a
    reading without time goes to the NULL day.
    """
    read = unique_messages(T.classified_records(stream).where("processed"), redelivery_horizon)
    typed = read.select(
        "sequence_number", "vehiculo", parse_timestamp("timestamp", allow_z=True).alias("reading_time"),
        *[parse_number(c).alias(c) for c in ("latitud", "longitud", "temperatura")], "evento",
    ).withColumn("day", F.to_date("reading_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # One file for each day: a micro-batch runs without adaptive execution, which would ignore a rebalance hint.
        batch.repartition("day").write.mode("overwrite").partitionBy("day").parquet(_batch_dir(out_root, batch_id))

    return StreamRun(out_root, run_available(typed, write, checkpoint))


def read_archive(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(C.READING_ARCHIVE).parquet(out_root).drop("batch_id")


# ---------------------------------------------------------------- stateful reports


def run_changelog(updates: DataFrame, out_root: str, checkpoint: str) -> StreamRun:
    """Run an update-mode aggregation, writing each micro-batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            _batch_dir(out_root, batch_id)
        )

    return StreamRun(out_root, run_available(updates, write, checkpoint, output_mode="update"))


def latest_state(spark: SparkSession, out_root: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Newest value of every key in a change log (one partial row per task per key)."""
    changes = spark.read.parquet(out_root)
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def alert_counts_by_window(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Distinct alerts per truck and hour of reading time (update mode)."""
    alerts = unique_messages(T.classified_records(stream).where(F.col("outcome") == M.ALERT), redelivery_horizon)
    timed = alerts.select("vehiculo", parse_timestamp("timestamp", allow_z=True).alias("reading_time"))
    hourly = timed.where(F.col("reading_time").isNotNull()).groupBy(
        "vehiculo", F.window("reading_time", "1 hour").alias("w")
    ).agg(F.count(F.lit(1)).alias("alerts"))
    return hourly.select(
        "vehiculo", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "alerts"
    )


def latest_vehicle_state(stream: DataFrame) -> DataFrame:
    """Latest processed message per truck by reading time, then sequence number."""
    ok = T.classified_records(stream).where(F.col("processed") & F.col("vehiculo").isNotNull())
    ok = ok.withColumn("reading_time", parse_timestamp("timestamp", allow_z=True)).where(
        F.col("reading_time").isNotNull()
    )
    best = F.max(F.struct("reading_time", "sequence_number", "temperatura", "latitud", "longitud", "evento"))
    return ok.groupBy("vehiculo").agg(best.alias("_b")).select("vehiculo", "_b.*")


def message_deliveries(stream: DataFrame) -> DataFrame:
    """Per message id: first delivering batch, its receipt time, and delivery count."""
    records = T.flatten_batches(stream)
    return records.groupBy("sequence_number").agg(
        F.min(F.struct("lote_id", "recibido")).alias("_f"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "sequence_number", F.col("_f.lote_id").alias("first_lote_id"),
        F.col("_f.recibido").alias("first_received"), "deliveries",
    )


def processed_totals(stream: DataFrame) -> DataFrame:
    """Running totals of batches, records, processed, alerts and failed."""
    per_batch = T.processed_per_batch(stream)
    return per_batch.groupBy(F.lit(1).alias("_all")).agg(
        F.count(F.lit(1)).alias("batches"),
        *[F.sum(c).cast("long").alias(c) for c in ("records", "processed", "alerts", "failed")],
    )


def session_messages(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Distinct processed messages with a truck and a reading time (append mode)."""
    ok = T.classified_records(stream).where(F.col("processed") & F.col("vehiculo").isNotNull())
    ok = ok.withColumn("reading_time", parse_timestamp("timestamp", allow_z=True)).where(
        F.col("reading_time").isNotNull()
    )
    return unique_messages(ok, redelivery_horizon).select(
        "sequence_number", "vehiculo", "reading_time", (F.col("outcome") == M.ALERT).alias("is_alert")
    )


def silent_trucks(stream: DataFrame, limit: str = "24 hours") -> DataFrame:
    """One row per silence of a truck that lasts longer than ``limit`` (append mode).

    Every message is a sign of life when it arrives, readable or not.  A
    truck's messages form a session that ends after ``limit`` without another
    one.  The latest arrival of any truck is the clock that ends it, so the
    alarm does not wait for the truck itself.  Redelivered messages keep
    their arrival and change nothing.  State is kept for trucks that are not
    silent yet.  Batches should arrive roughly in order: a message that comes
    after the truck's alarm but arrived before it does not take it back.
    """
    micros = "CAST(TRY_CAST(r.kinesis.approximateArrivalTimestamp AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    signs = stream.select(F.explode("Records").alias("r")).select(
        F.col("r.kinesis.partitionKey").alias("vehiculo"), F.expr(f"timestamp_micros({micros})").alias("arrival"))
    sessions = signs.where("vehiculo IS NOT NULL AND arrival IS NOT NULL").withWatermark("arrival", "0 seconds").groupBy(
        "vehiculo", F.session_window("arrival", f"{limit} 1 microsecond")).agg(F.max("arrival").alias("last"))
    last = T.epoch_seconds_to_ntz("unix_micros(last) / 1000000D")
    return sessions.select("vehiculo", last.alias("last_arrival"), (last + F.expr(f"INTERVAL '{limit}'")).alias("alarm_time"))


AT_RISK_COLUMNS = ("sequence_number", "reading_time", "temperatura", "vehiculo", "id_pedido", "conductor", "hora_programada", "hora_real")


def delivery_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivery attempts in the files of ``folder`` that match ``pattern``."""
    reader = spark.readStream.schema(C.ENTREGAS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def orders_at_risk(stream: DataFrame, deliveries: DataFrame, latest: int = 7, disorder: int = 7) -> DataFrame:
    """Each alert beside every delivery that its truck had on board at the reading (append mode).

    A delivery is on board from 24 hours before its planned time to its
    actual time.  Alerts that arrive more than ``latest`` days after their
    reading are left out.  A delivery waits under each day that it was on
    board, so an alert meets only its truck's deliveries of one day, and both
    are forgotten once that day is closed.  Either stream may come first: a
    day stays open until both are past it, alerts by ``latest`` days and
    deliveries by ``disorder`` days, which is how far their rows may be out
    of order.
    """

    def midnight(day: F.Column) -> F.Column:
        return F.timestamp_seconds(F.unix_date(day) * 86400).alias("day")

    alerts = T.classified_records(stream).where(F.col("outcome") == M.ALERT)
    placed = T.alert_positions(alerts.select("arrival", *T.ALERT_COLUMNS[1:]), "arrival").where(
        F.col("vehiculo").isNotNull() & (F.col("arrival") <= F.col("reading_time") + F.make_dt_interval(F.lit(latest))))
    alerts = placed.select("sequence_number", "reading_time", "temperatura", "vehiculo", midnight(F.to_date("reading_time"))).withWatermark(
        "day", f"{latest + 1} days").dropDuplicates(["sequence_number", "day"])

    loaded = F.col("hora_programada") - F.expr("INTERVAL 24 HOURS")
    on_board = deliveries.where(F.col("vehiculo").isNotNull() & (loaded <= F.col("hora_real"))).withColumn(
        "day", F.explode(F.sequence(F.to_date(loaded), F.to_date("hora_real"))))
    on_board = on_board.select(*deliveries.columns, midnight(F.col("day"))).withWatermark("day", f"{disorder + 1} days").dropDuplicates()
    return alerts.join(on_board, ["vehiculo", "day"]).where(F.col("reading_time").between(loaded, F.col("hora_real"))).select(*AT_RISK_COLUMNS)


def run_append(rows: DataFrame, out_root: str, checkpoint: str) -> StreamRun:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out_root, batch_id))

    return StreamRun(out_root, run_available(rows, write, checkpoint))


def vehicle_sessions(messages: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions per truck: runs of messages with no reading-time gap over ``gap``.

    Late messages take their place by reading time, because sessions are cut
    from all messages received so far.
    """
    instants = messages.groupBy("vehiculo", "reading_time").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_alert").alias("alerts"))
    runs = gap_runs(instants, ["vehiculo"], "reading_time", gap, out="session_start")
    return runs.groupBy("vehiculo", "session_start").agg(
        F.max("reading_time").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("alerts").alias("alerts"),
    )


def dead_letter_rate(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Distinct failed messages per hour of arrival and reason (update mode)."""
    failed = T.classified_records(stream).where(F.col("outcome").isin(*M.DEAD_LETTER_OUTCOMES))
    unique = unique_messages(failed, redelivery_horizon)
    hourly = unique.groupBy(F.window("arrival", "1 hour").alias("w"), F.col("outcome").alias("reason")).agg(
        F.count(F.lit(1)).alias("dead_letters")
    )
    return hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reason", "dead_letters"
    )
