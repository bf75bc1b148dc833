"""The skew-safe ordered helpers equal plain single-task computations.

Inputs are small made-up series with one hot key spanning many days, ties
and NULL groups.
"""

from __future__ import annotations

import datetime
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rutalake.operators.sequences import exact_percentiles, gap_runs, ordered_prefix, running_max, top_k_per_group

BASE = datetime.datetime(2025, 1, 1)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep shuffles at several partitions so groups cross partition borders."""
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    old = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], "7")
    yield
    for k, v in zip(keys, old):
        spark.conf.set(k, v)


def series(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B", None])
        t = BASE + datetime.timedelta(minutes=rnd.choice([0, 10, 29, 30, 31, 45, 300, 1439, 1441]) * rnd.randint(0, 40))
        rows.append((key, t, rnd.randint(-5, 5)))
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000))
def test_gap_runs_matches_sequential(spark, seed):
    rows = series(seed)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = sorted(((r["k"], r["t"], r["run_start"]) for r in gap_runs(df, ["k"], "t", "30 minutes").collect()),
                 key=repr)
    expected = []
    by_key = {}
    for k, t, _ in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, prev = None, None
        for t in ts:
            if prev is None or t - prev > datetime.timedelta(minutes=30):
                start = t
            expected.append((k, t, start))
            prev = t
    assert got == sorted(expected, key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000))
def test_running_max_matches_sequential(spark, seed):
    rows = series(seed)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int").dropDuplicates(["k", "t"])
    out = running_max(df, ["k"], ["t"], F.when(F.col("v") > 0, F.col("t")), "last_pos", inclusive=False)
    got = {(r["k"], r["t"]): r["last_pos"] for r in out.collect()}
    data = sorted(((r["k"], r["t"], r["v"]) for r in df.collect()), key=lambda x: (repr(x[0]), x[1]))
    last = {}
    for k, t, v in data:
        assert got[(k, t)] == last.get(k)
        if v > 0:
            last[k] = t


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000))
def test_prefix_percentiles_and_top_k(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["HOT"] * 5 + ["a", "b", None]), float(rnd.randint(0, 50)), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, x double, id int")
    pre = ordered_prefix(df, [F.col("x").asc(), F.col("id").asc()], {"n": F.lit(1), "s": F.col("x")}, ["g"])
    assert pre.rdd.getNumPartitions() > 1
    for r in pre.collect():
        before = [x for g, x, i in rows if g == r["g"] and (x, i) <= (r["x"], r["id"])]
        assert (r["n"], r["s"]) == (len(before), sum(before))
    pct = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in exact_percentiles(df, ["g"], "x", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {g for g, _, _ in rows}:
        xs = sorted(x for gg, x, _ in rows if gg == g)

        def cont(q):
            pos = q * (len(xs) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(xs) - 1)
            return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])

        assert pct[g][0] == len(xs)
        assert abs(pct[g][1] - cont(0.5)) < 1e-9 and abs(pct[g][2] - cont(0.9)) < 1e-9
    top = top_k_per_group(df, ["g"], [F.col("x").desc(), F.col("id").asc()], 3, salt_on="id")
    got = sorted((r["g"] or "", r["rank"], r["id"]) for r in top.collect())
    expected = []
    for g in {g for g, _, _ in rows}:
        ranked = sorted([(x, i) for gg, x, i in rows if gg == g], key=lambda p: (-p[0], p[1]))[:3]
        expected += [(g or "", n + 1, i) for n, (_, i) in enumerate(ranked)]
    assert got == sorted(expected)
