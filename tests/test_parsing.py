"""Text parsing rules, with ANSI mode on and off."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rutalake.functions.money import cents
from rutalake.functions.parsing import is_number_text, parse_decimal, parse_number, parse_timestamp

T = datetime.datetime

# Made-up texts covering accepted forms, impossible dates and junk.
TIMES = [
    ("2025-03-04 05:06:07", T(2025, 3, 4, 5, 6, 7)),
    ("2025-03-04T05:06:07", T(2025, 3, 4, 5, 6, 7)),
    ("  2025-03-04  ", T(2025, 3, 4)),
    ("2025-03-04T05:06:07-05:00", T(2025, 3, 4, 5, 6, 7)),
    ("2025-03-04 05:06:07+00:00", T(2025, 3, 4, 5, 6, 7)),
    ("2026-02-31", None),
    ("2025-02-29 10:00:00", None),
    ("2025-01-01 24:00:00", None),
    ("13/01/2026 23:40", None),
    ("not-a-date", None),
    ("", None),
    (None, None),
    ("2025-03-04T05:06:07Z", None),
    ("2025-03-04 05:06:07.5", None),
]
# Made-up amount texts: valid notations and the kinds of junk exports carry.
NUMBERS = [
    ("12", 12.0), ("-3.50", -3.5), (" 105.38 ", 105.38), (".5", 0.5), ("5.", 5.0), ("1.5e3", 1500.0),
    ("+2E-2", 0.02), ("0", 0.0), ("abc", None), ("N/A", None), ("12,50", None), ("$45.00", None),
    ("—", None), ("", None), (None, None), ("1e", None), ("NaN", None), ("Infinity", None), ("1.5d", None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_timestamps(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [e for _, e in TIMES]
    z = spark.createDataFrame([("2025-03-04T05:06:07Z",)], "s string").select(parse_timestamp("s", allow_z=True))
    assert z.first()[0] == T(2025, 3, 4, 5, 6, 7)


def test_numbers(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "s string")
    rows = df.select(parse_number("s"), is_number_text("s")).collect()
    assert [r[0] for r in rows] == [e for _, e in NUMBERS]
    assert [r[1] for r in rows] == [None if t is None else e is not None for t, e in NUMBERS]


def test_decimals_round_half_away_from_zero(spark, ansi):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("25.50",), ("abc",), ("12345678.9",)], "s string")
    got = [r[0] for r in df.select(parse_decimal("s", 9, 2)).collect()]
    assert [None if v is None else str(v) for v in got] == ["1.01", "-1.01", "25.50", None, None]


def test_cents_round_half_up(spark, ansi):
    df = spark.createDataFrame([(0.125,), (2.675,), (None,)], "m double")
    assert [None if r[0] is None else str(r[0]) for r in df.select(cents(F.col("m"))).collect()] == ["0.13", "2.68", None]
