"""Stored monthly summaries, and months in which revenue changes its level."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from rutalake.operators.level_shifts import level_starts, revenue_level_shifts
from rutalake.operators.summaries import monthly_summaries, rolling_sales
from rutalake.plans import sales_reports

COLUMNS = "categoria string, fecha timestamp_ntz, monto double"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_periods_answered_from_summaries_are_close_to_the_orders(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    star = sales_reports.star_rows(spark, folder).where("fecha is not null and monto is not null").toPandas()
    months = star.fecha.dt.year * 12 + star.fecha.dt.month - 1
    got = {(r.categoria, r.month.year * 12 + r.month.month - 1): r for r in sales_reports.rolling_quarter_sales(spark, folder).collect()}
    expected = 0
    for category in [None, *star.categoria.dropna().unique()]:
        of_category = star.categoria.isna() if category is None else star.categoria == category
        for month in range(months.min(), months.max() + 1):
            rows = star[of_category & months.between(month - 2, month)]
            if rows.empty:
                continue
            expected += 1
            row = got[category, month]
            assert row.orders == len(rows)
            assert abs(row.customers_estimate - rows.id_cliente.nunique()) <= 0.05 * rows.id_cliente.nunique()
            assert row.median_estimate in set(rows.monto)
            assert (rows.monto <= row.median_estimate).mean() >= 0.49 and (rows.monto < row.median_estimate).mean() <= 0.51
    assert len(got) == expected


def test_no_orders_give_no_periods(spark):
    assert rolling_sales(monthly_summaries(spark.createDataFrame([], COLUMNS + ", id_cliente string"))).isEmpty()


def cheapest(series):
    """Every way to cut, by its cost and number of cuts."""
    n, v = len(series), np.mean(np.diff(series) ** 2) / 2
    ways = (cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k))
    return min(ways, key=lambda cuts: (round(sum(((p - p.mean()) ** 2).sum() for p in np.split(series, cuts)) + 3 * v * np.log(n) * len(cuts), 9), len(cuts)))


def test_levels_start_where_all_ways_to_cut_cost_most():
    random = np.random.default_rng(3)
    for _ in range(60):
        series = np.repeat(random.integers(0, 30, 3), random.integers(1, 4, 3)) + random.normal(0, 1, 1) * random.random()
        series = series + random.normal(0, 2, len(series))
        assert level_starts(series) == list(cheapest(series))
    assert level_starts(np.array([0.1 + 0.2, 0.3, 0.3])) == level_starts(np.zeros(5)) == level_starts(np.array([4.0])) == []


def test_shifts_are_found_in_their_month_only(spark):
    rows = []
    for month in range(24):
        day = dt.datetime(2024 + month // 12, month % 12 + 1, 9)
        rows += [("flat", day, 10.0), ("grown", day, 10.0 + month % 2), ("grown", day, 30.0 if month >= 15 else None), ("late", day if month > 11 else None, 5.0)]
    rows += [(None, day, 1.0)]
    got = revenue_level_shifts(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.categoria, r.month) for r in got) == [("grown", dt.date(2025, 4, 1)), ("late", dt.date(2025, 1, 1))]
    assert {(r.level_before, r.level_after) for r in got if r.categoria == "late"} == {(0.0, 5.0)}
    assert revenue_level_shifts(spark.createDataFrame([], COLUMNS)).isEmpty()
