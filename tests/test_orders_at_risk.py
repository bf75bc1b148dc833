"""Alerts joined to running deliveries: the same rows as from the complete tables, in any order of arrival."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rutalake.operators import telemetry as T
from rutalake.plans import stream_reports
from rutalake.sources.raw import read_raw
from rutalake.streaming import jobs as S


def expected(spark, folder):
    """The join of the complete tables."""
    batches = read_raw(spark, folder, "lotes_iot")
    arrivals = T.flatten_batches(batches).groupBy("sequence_number").agg(F.min("arrival").alias("arrival"))
    alerts = T.alert_positions(T.alerts_from(T.classified_records(batches))).join(arrivals, "sequence_number").where(
        "arrival <= reading_time + interval 7 days")
    deliveries = read_raw(spark, folder, "entregas").distinct().withColumnRenamed("vehiculo", "truck")
    return alerts.join(deliveries, F.expr(
        "vehiculo = truck and reading_time between hora_programada - interval 24 hours and hora_real")).select(*S.AT_RISK_COLUMNS)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_equals_the_join_of_complete_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    whole = expected(spark, folder)
    assert not whole.isEmpty() and same_rows(stream_reports.stream_orders_at_risk(spark, folder), whole)


@pytest.mark.parametrize("first", ["lotes_iot", "entregas"])
def test_order_of_arrival_and_restarts_change_nothing(spark, sf001, scratch, first):
    parts = {}
    for table, by in (("lotes_iot", "lote_id"), ("entregas", "hora_programada")):
        rows = pq.read_table(os.path.join(sf001, f"{table}.parquet")).sort_by(by)
        os.makedirs(os.path.join(scratch, table))
        parts[table] = [(os.path.join(scratch, table, f"{i}.parquet"), rows.slice(i * len(rows) // 4, (i + 1) * len(rows) // 4 - i * len(rows) // 4)) for i in range(4)]
    second = ({*parts} - {first}).pop()
    progress = []
    for arrived in (parts[first][:3], parts[second][:2] + parts[first][3:], parts[second][2:], []):
        for path, rows in arrived:
            pq.write_table(rows, path)
        alerts, deliveries = (stream(spark, os.path.join(scratch, t), max_files_per_trigger=1)
                              for stream, t in ((S.batch_stream, "lotes_iot"), (S.delivery_stream, "entregas")))
        progress += S.run_append(S.orders_at_risk(alerts, deliveries), os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")).progress
    assert same_rows(S.read_batches(spark, os.path.join(scratch, "out"), S.AT_RISK_COLUMNS), expected(spark, sf001))
    forgotten = [s["numRowsRemoved"] for p in progress for s in p["stateOperators"] if "Join" in s["operatorName"]]
    assert sum(forgotten) > 1000  # rows of closed days
