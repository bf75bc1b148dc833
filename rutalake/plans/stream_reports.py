"""Streaming report jobs: consume every delivered batch, then return the result.

Each call streams the batch table of a folder to completion (trigger
``availableNow``) into a fresh output folder with its own checkpoint, and
returns the output as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rutalake.session import file_system, run_folder
from rutalake.streaming import jobs as S

_TABLE = "lotes_iot.parquet"


def _place(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table that is stored as one file or as a folder of part files."""
    files, path = file_system(spark, f"{folder}/{table}")
    return (f"{folder}/{table}", "*.parquet") if files.getFileStatus(path).isDirectory() else (folder, table)


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return S.batch_stream(spark, *_place(spark, folder, _TABLE))


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "alert-stream")
    S.run_alert_stream(_batches(spark, folder), out, cp)
    return S.read_alerts(spark, out)


def stream_alert_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "alert-windows")
    S.run_changelog(S.alert_counts_by_window(_batches(spark, folder)), out, cp)
    return S.latest_state(spark, out, ["vehiculo", "window_start"], ["window_end", "alerts"])


def stream_latest_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "vehicle-state")
    S.run_changelog(S.latest_vehicle_state(_batches(spark, folder)), out, cp)
    return S.latest_state(
        spark, out, ["vehiculo"],
        ["reading_time", "sequence_number", "temperatura", "latitud", "longitud", "evento"],
    )


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "message-dedup")
    S.run_changelog(S.message_deliveries(_batches(spark, folder)), out, cp)
    return S.latest_state(spark, out, ["sequence_number"], ["first_lote_id", "first_received", "deliveries"])


def stream_processed_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "processed-totals")
    S.run_changelog(S.processed_totals(_batches(spark, folder)), out, cp)
    return S.latest_state(spark, out, ["_all"], ["batches", "records", "processed", "alerts", "failed"]).drop("_all")


def stream_vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "vehicle-sessions")
    S.run_append(S.session_messages(_batches(spark, folder)), out, cp)
    messages = spark.read.parquet(out).select("sequence_number", "vehiculo", "reading_time", "is_alert")
    return S.vehicle_sessions(messages)


def broker_message_alerts(spark: SparkSession, messages_folder: str) -> DataFrame:
    """Alerts, with their earliest arrival, from a folder of messages that arrived one per row."""
    out, cp = _paths(spark, "message-alerts")
    S.run_message_alerts(S.message_stream(spark, messages_folder), out, cp)
    return S.read_message_alerts(spark, out)


def stream_telemetry_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable message as a typed reading, from the archive split by day."""
    out, cp = _paths(spark, "archive")
    S.run_archive(_batches(spark, folder), out, cp)
    return S.read_archive(spark, out)


def stream_dead_letter_rate(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _paths(spark, "dead-letter-rate")
    S.run_changelog(S.dead_letter_rate(_batches(spark, folder)), out, cp)
    return S.latest_state(spark, out, ["window_start", "reason"], ["window_end", "dead_letters"])


def stream_silent_truck_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """One alarm for each time that a truck sent nothing for more than a day."""
    out, cp = _paths(spark, "silent-trucks")
    S.run_append(S.silent_trucks(_batches(spark, folder)), out, cp)
    return S.read_batches(spark, out, ["vehiculo", "last_arrival", "alarm_time"])


def stream_orders_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert beside the deliveries that its truck had on board."""
    out, cp = _paths(spark, "orders-at-risk")
    deliveries = S.delivery_stream(spark, *_place(spark, folder, "entregas.parquet"))
    S.run_append(S.orders_at_risk(_batches(spark, folder), deliveries), out, cp)
    return S.read_batches(spark, out, S.AT_RISK_COLUMNS)
