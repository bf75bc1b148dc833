"""The nearest relief truck: equal to comparing all trucks, without doing so."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rutalake.contracts import SENSORES
from rutalake.operators import relief

T0 = dt.datetime(2025, 3, 9, 2, 30)  # missing from clocks in New York
SCHEMA = "vehiculo string, start_time timestamp_ntz"


def readings(spark, rows):
    named = [(v, T0 + dt.timedelta(minutes=m), lat, lon, 1.0, "OK") for v, m, lat, lon in rows]
    return spark.createDataFrame(named, SENSORES)


def test_positions_hold_for_an_hour_or_until_the_next_one(spark):
    rows = [("A", 0, 40.0, -3.0), ("A", 0, 39.0, 9.0), ("B", -60, 40.0, -3.1), ("C", -61, 40.0, -3.0), ("D", -30, 40.0, -3.01),
            ("D", -5, 41.0, -3.0), ("D", -2, None, -3.0), ("D", 1, 40.0, -3.0), ("E", -10, None, None)]
    asked = spark.createDataFrame([("A", T0), ("E", T0), ("X", T0)], SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = {r.vehiculo: r for r in relief.nearest_relief_truck(asked, readings(spark, rows)).collect()}
            assert (found["A"].relief_vehicle, found["A"].seen_at) == ("B", T0 - dt.timedelta(minutes=60))
            assert 8 < found["A"].distance_km < 9
            assert found["E"].relief_vehicle is found["X"].relief_vehicle is found["X"].seen_at is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_far_trucks_across_the_date_line_and_the_poles(spark):
    rows = [("A", 0, 0.0, 179.9), ("B", 0, 0.0, -179.9), ("C", 0, 0.0, 170.0), ("N", -120, 89.9, 0.0), ("M", -120, 89.9, 180.0), ("S", -120, -89.0, 0.0)]
    asked = spark.createDataFrame([("A", T0), ("S", T0 - dt.timedelta(hours=2)), ("N", T0 - dt.timedelta(hours=2))], SCHEMA)
    found = {r.vehiculo: r for r in relief.nearest_relief_truck(asked, readings(spark, rows)).collect()}
    assert {v: r.relief_vehicle for v, r in found.items()} == {"A": "B", "S": "N", "N": "M"}
    assert 22 < found["A"].distance_km < 23 and 19_000 < found["S"].distance_km < 20_100
    assert relief.nearest_relief_truck(asked.limit(0), readings(spark, rows)).isEmpty()


def test_codes_decide_between_equal_distances(spark):
    rows = [("A", 0, 10.0, 10.0), ("C", 0, 10.5, 10.0), ("B", -3, 10.5, 10.0)]
    found = relief.nearest_relief_truck(spark.createDataFrame([("A", T0)], SCHEMA), readings(spark, rows)).first()
    assert found.relief_vehicle == "B"


def test_positions_come_once_for_each_ten_minutes(spark):
    slots = relief.latest_positions(readings(spark, [("A", 0, 1.0, 1.0), ("A", 25, 1.0, 1.0)])).groupBy("seen_at").agg(F.count("*").alias("n"))
    assert sorted(r.n for r in slots.collect()) == [1, 1]
