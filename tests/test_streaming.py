"""Streams give the batch results, survive restarts and never repeat an alert."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rutalake.contracts import LOTES_IOT
from rutalake.operators import telemetry as T
from rutalake.plans import stream_reports
from rutalake.streaming import jobs as S


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_batches(sf001, folder, parts):
    """Write the batch table as several files, by lote_id ranges, into ``folder``."""
    table = pq.read_table(os.path.join(sf001, "lotes_iot.parquet"))
    ids = sorted(table.column("lote_id").to_pylist())
    os.makedirs(folder, exist_ok=True)
    bounds = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    import pyarrow.compute as pc

    files = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(table["lote_id"], bounds[i]), pc.less(table["lote_id"], bounds[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, table.filter(mask)))
    return files


def test_replayed_batch_overwrites_its_output(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    cp = os.path.join(scratch, "cp")
    S.run_alert_stream(S.batch_stream(spark, sf001, "lotes_iot.parquet"), out, cp)
    first = S.read_alerts(spark, out).count()
    S.run_alert_stream(S.batch_stream(spark, sf001, "lotes_iot.parquet"), out, os.path.join(scratch, "cp2"))
    # A fresh checkpoint replays batch 0 into the same folder: same rows, no duplicates.
    assert S.read_alerts(spark, out).count() == first


def test_latest_vehicle_state_brute_force(spark, sf001):
    got = {r["vehiculo"]: r for r in stream_reports.stream_latest_vehicle_state(spark, sf001).collect()}
    cl = T.classified_records(spark.read.parquet(os.path.join(sf001, "lotes_iot.parquet")))
    from rutalake.functions.parsing import parse_timestamp

    rows = cl.where("processed AND vehiculo IS NOT NULL").withColumn(
        "reading_time", parse_timestamp("timestamp", allow_z=True)).where("reading_time IS NOT NULL").collect()
    best = {}
    for r in rows:
        k = (r["reading_time"], r["sequence_number"])
        if r["vehiculo"] not in best or k > best[r["vehiculo"]][0]:
            best[r["vehiculo"]] = (k, r)
    assert set(got) == set(best)
    for v, (_, r) in best.items():
        assert (got[v]["reading_time"], got[v]["sequence_number"], got[v]["temperatura"]) == (
            r["reading_time"], r["sequence_number"], r["temperatura"])


def test_vehicle_sessions_brute_force(spark, sf001):
    from rutalake.functions.parsing import parse_timestamp

    cl = T.classified_records(spark.read.parquet(os.path.join(sf001, "lotes_iot.parquet")))
    msgs = (cl.where("processed AND vehiculo IS NOT NULL")
            .withColumn("reading_time", parse_timestamp("timestamp", allow_z=True))
            .where("reading_time IS NOT NULL").dropDuplicates(["sequence_number"]).collect())
    import datetime

    per_truck = {}
    for m in msgs:
        per_truck.setdefault(m["vehiculo"], []).append((m["reading_time"], m["outcome"] == "alert"))
    expected = set()
    for v, items in per_truck.items():
        items.sort()
        start, last, n, a = None, None, 0, 0
        for t, is_alert in items:
            if start is None or t - last > datetime.timedelta(minutes=30):
                if start is not None:
                    expected.add((v, start, last, n, a))
                start, n, a = t, 0, 0
            last, n, a = t, n + 1, a + int(is_alert)
        expected.add((v, start, last, n, a))
    got = {tuple(r) for r in stream_reports.stream_vehicle_sessions(spark, sf001).collect()}
    assert got == expected


def test_dead_letter_rate_equals_batch(spark, sf001):
    cl = T.classified_records(spark.read.parquet(os.path.join(sf001, "lotes_iot.parquet")))
    failed = T.distinct_messages(cl).where(F.col("outcome").isin("bad_encoding", "bad_json", "missing_field"))
    hourly = failed.groupBy(F.window("arrival", "1 hour").alias("w"), F.col("outcome").alias("reason")).count()
    expected = hourly.select(F.col("w.start").alias("window_start"), "reason", F.col("w.end").alias("window_end"),
                             F.col("count").alias("dead_letters"))
    assert same_rows(stream_reports.stream_dead_letter_rate(spark, sf001), expected)


def run_in_two_starts(sf001, scratch, run):
    """Deliver half of the batches, run, deliver the rest, and run twice more from the same checkpoint."""
    src = os.path.join(scratch, "src")
    files = split_batches(sf001, src, 2)
    for path, part in files:
        pq.write_table(part, path)
        run(src)
    run(src)


def test_archive_writes_one_file_a_day(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    S.run_archive(S.batch_stream(spark, sf001, "lotes_iot.parquet"), out, os.path.join(scratch, "cp"))
    files = spark.read.parquet(out).select("batch_id", "day", F.col("_metadata.file_path").alias("file"))
    assert files.groupBy("batch_id", "day").agg(F.count_distinct("file").alias("n")).where("n > 1").isEmpty()


@pytest.mark.parametrize(("report", "query", "keys"), [
    (S.alert_counts_by_window, "stream_alert_counts_by_window", ["vehiculo", "window_start"]),
    (S.latest_vehicle_state, "stream_latest_vehicle_state", ["vehiculo"]),
    (S.processed_totals, "stream_processed_totals", ["_all"]),
])
def test_reports_resume_from_their_checkpoint(spark, sf001, scratch, report, query, keys):
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    run_in_two_starts(sf001, scratch, lambda src: S.run_changelog(report(S.batch_stream(spark, src)), out, cp))
    expected = getattr(stream_reports, query)(spark, sf001)
    values = [c for c in expected.columns if c not in keys]
    got = S.latest_state(spark, out, keys, values).select(*expected.columns)
    assert same_rows(got, expected)


def test_silent_trucks_are_reported_once_by_others_messages(spark, scratch):
    """Made-up arrivals in hours; the second folder of files comes after a restart, with one message delivered again."""
    def batch(number, arrivals):
        records = [(None, (truck, f"{truck}-{hour}", hour * 3600.0, "not base64")) for truck, hour in arrivals]
        return (number, dt.datetime(2025, 1, 1), records)

    def run():
        S.run_append(S.silent_trucks(S.batch_stream(spark, f"{scratch}/in", max_files_per_trigger=1)), f"{scratch}/out", f"{scratch}/state")
        found = S.read_batches(spark, f"{scratch}/out", ["vehiculo", "last_arrival", "alarm_time"]).collect()
        hours = [(r.vehiculo, *((t - dt.datetime(1970, 1, 1)).total_seconds() / 3600 for t in r[1:])) for r in found]
        return sorted(hours)

    def arrive(*batches):
        spark.createDataFrame(batches, LOTES_IOT).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    arrive(batch(1, [("A", 1), ("B", 2), ("A", 25), ("C", 3)]), batch(2, [("A", 26)]))
    assert run() == []
    arrive(batch(3, [("A", 27.5), (None, 900)]))
    assert run() == [("B", 2, 26), ("C", 3, 27)]
    arrive(batch(4, [("B", 2), ("A", 51.5), ("B", 70)]), batch(5, [("A", 80)]))
    assert run() == [("A", 51.5, 75.5), ("B", 2, 26), ("C", 3, 27)]
