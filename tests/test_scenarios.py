"""Scenarios across modules: landing awkward text, broken messages, shared codes and busy seconds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rutalake.contracts import SENSORES
from rutalake.functions.messages import object_keys
from rutalake.operators import fleet
from rutalake.operators.components import connected_components
from rutalake.operators.sequences import ordered_prefix
from rutalake.sources import bronze


def test_line_breaks_survive_landing(spark, scratch):
    rows = [("two\nlines", 'say "hi", then go'), ("dos\r\nlíneas", None), ("", " padded ")]
    bronze.land_raw({"notes": spark.createDataFrame(rows, "body string, remark string")}, scratch)
    back = bronze.read_by_header(spark, bronze.table_folder(scratch, "notes"), ["remark", "body", "absent"])
    assert {tuple(r) for r in back.collect()} == {(remark, body, None) for body, remark in rows}


def test_bare_dates_are_timestamps(spark, scratch):
    bronze.land_raw({"holidays": spark.createDataFrame([("2025-12-24", "7"), ("2026-01-06", "8")], "day string, n string")}, scratch)
    found = {r["column_name"]: r["data_type"] for r in bronze.discover_schema(spark, scratch, ["holidays"]).collect()}
    assert found == {"day": "timestamp", "n": "int"}


@pytest.mark.parametrize(("text", "keys"), [
    ('{"a":{"b":[1]},"c":null}', ["a", "c"]), ("{}", []), ('{"k":"' + "x" * 200_000 + '"}', ["k"]),
    ("{'a':1}", None), ('{"a":1}{"b":2}', None), ('{"a":1},{"b":2}', None), ('{"a":1} }', None), ('{"a":"\n"}', None), ("[1]", None),
])
def test_only_one_whole_object_counts(spark, text, keys):
    assert spark.createDataFrame([(text,)], "p string").select(object_keys(F.col("p"))).first()[0] == keys


def test_driver_and_truck_may_share_a_code(spark):
    rows = [("X1", "T1"), ("D2", "X1"), ("D3", None)]
    crews = fleet.fleet_crew_components(spark.createDataFrame(rows, "conductor string, vehiculo string")).collect()
    assert {(r["node"], r["kind"], r["component_size"]) for r in crews} == {
        ("X1", "driver", 2), ("T1", "truck", 2), ("D2", "driver", 2), ("X1", "truck", 2), ("D3", "driver", 1)}


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 120).select((F.col("id") * 37 % 120).alias("a"), ((F.col("id") - 1) * 37 % 120).alias("b"))
    found = connected_components(links)
    assert found.count() == 120 and found.where("component <> 0").isEmpty()


def test_prefix_sums_hold_when_sorts_draw_few_samples(spark):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(key, "2")
    try:
        rows = spark.range(0, 20_000, 1, 7).select((F.col("id") * 7919 % 20_000).alias("n"), F.lit("unused").alias("note"))
        summed = ordered_prefix(rows, [F.col("n").asc()], {"place": F.lit(1).cast("long")})
        assert summed.where("place <> n + 1").isEmpty()
    finally:
        spark.conf.unset(key)


def test_many_readings_in_one_second_make_one_trip(spark):
    start = dt.datetime(2025, 3, 9, 23, 59, 30)
    rows = [("V9", start, 1.0, 2.0, float(i), "TEMP_CRITICA" if i % 2 else "OK") for i in range(50)]
    rows += [("V9", start + dt.timedelta(minutes=30), 1.0, 2.0, 5.0, "OK"), ("V9", start + dt.timedelta(minutes=61), 1.0, 2.0, 5.0, None)]
    trips = fleet.vehicle_trips(spark.createDataFrame(rows, SENSORES)).orderBy("trip_start").collect()
    assert [(t["readings"], t["critical"]) for t in trips] == [(51, 25), (1, 0)]


def test_exposure_counts_whole_and_edge_hours(spark):
    planned, done = dt.datetime(2025, 5, 2, 10), dt.datetime(2025, 5, 2, 11, 20)
    inside = [dt.datetime(2025, 5, 1, 10), dt.datetime(2025, 5, 1, 18, 5), done]
    outside = [dt.datetime(2025, 5, 1, 9, 59, 59), dt.datetime(2025, 5, 2, 11, 20, 1)]
    readings = spark.createDataFrame([("V1", t, 0.0, 0.0, 9.0, "TEMP_CRITICA") for t in inside + outside], SENSORES)
    deliveries = spark.createDataFrame(
        [("O1", planned, done, "Norte", "D1", "V1"), ("O2", planned, None, "Norte", "D1", "V1"), ("O3", planned, done, "Norte", "D1", "V2")],
        "id_pedido string, hora_programada timestamp_ntz, hora_real timestamp_ntz, zona string, conductor string, vehiculo string")
    assert [(r["id_pedido"], r["critical_readings"]) for r in fleet.orders_exposed_to_alerts(deliveries, readings).collect()] == [("O1", 3)]
    assert [tuple(r) for r in fleet.driver_vehicle_temperature_exposure(deliveries, readings).collect()] == [("D1", 2, 1, 0.5)]
