"""Lookups by key: same rows as a scan, from a small part of the table."""

from __future__ import annotations

from pyspark.sql import functions as F

from rutalake.plans import stream_reports
from rutalake.sources import keyed


def rows_read(df) -> int:
    """Rows that the scan of an executed query gave to its filter."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_few_keys_are_found_without_a_scan(spark, scratch):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("alert_id"), "id")
    keyed.write_keyed(rows.unionAll(rows.where("id < 5")), scratch, "alert_id")
    table = spark.read.parquet(scratch)
    asked = rows.where("id % 20000 = 3").select("alert_id", F.lit(1).alias("id"))
    unknown = spark.createDataFrame([("none",), (None,)], "alert_id string")
    found = keyed.fetch(table, "alert_id", asked.select("alert_id").unionAll(asked.select("alert_id")).unionAll(unknown))
    assert sorted(r.id for r in found.collect()) == sorted([*range(3, 200_000, 20_000), 3])
    assert rows_read(found) <= 20 * keyed.PAGE_ROWS


def test_many_and_no_keys(spark, scratch, monkeypatch):
    keyed.write_keyed(spark.range(100), scratch, "id")
    table = spark.read.parquet(scratch)
    assert keyed.fetch(table, "id", table.where("id > 100")).isEmpty()
    expected = sorted(table.where("id % 3 = 0").collect())
    assert sorted(keyed.fetch(table, "id", table.where("id % 3 = 0")).collect()) == expected
    monkeypatch.setattr(keyed, "NAMED_KEYS", 5)
    assert sorted(keyed.fetch(table, "id", table.where("id % 3 = 0")).collect()) == expected


def test_stored_alerts_are_laid_out_for_lookups(spark, sf001):
    stored = stream_reports.alert_stream(spark, sf001)
    ids = stored.limit(3)
    found = keyed.fetch(stored, "alert_id", ids)
    assert {r.alert_id for r in found.collect()} == {r.alert_id for r in ids.collect()}
    assert rows_read(found) < stored.count()
