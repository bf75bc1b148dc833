"""Months in which a category's revenue moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Differences below this share of the largest value are rounding.
_ROUNDING = 1e-9


def level_starts(series: np.ndarray) -> list[int]:
    """Where new levels start in ``series``: the cuts into stretches that cost least.

    A stretch costs the squared differences from its mean, and each cut
    ``3 v ln(n)``, where ``v`` is half the mean squared difference between
    neighbours.  At equal cost fewer cuts win, then the earlier last cut.
    """
    n, largest = len(series), np.abs(series).max(initial=0)
    if n < 2 or np.abs(np.diff(series)).max() <= _ROUNDING * largest:
        return []
    values = series / largest
    values -= values.mean()
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values * values))
    cost, cuts, starts = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -penalty, -1
    for end in range(1, n + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + penalty + spread
        least = np.flatnonzero(total <= total.min() + _ROUNDING * penalty)
        starts[end] = least[np.argmin(cuts[least])]
        cost[end], cuts[end] = total[starts[end]], cuts[starts[end]] + 1
    found, at = [], starts[n]
    while at:
        found.append(int(at))
        at = starts[at]
    return found[::-1]


def revenue_level_shifts(orders: DataFrame) -> DataFrame:
    """Rows (categoria, month, level_before, level_after): each month that starts a new level of monthly revenue.

    ``orders`` has the columns categoria, fecha and monto; rows with a NULL
    in one of them are left out.  Every series covers all months from the
    earliest to the latest order of any category, with 0 where a category
    has none.  Orders are summed by month before a category's series, one
    value per month, meets in one task.
    """
    monthly = orders.where("categoria is not null and fecha is not null and monto is not null").groupBy(
        "categoria", ((F.year("fecha") * 12 + F.month("fecha")) - 1).alias("month")).agg(F.sum("monto").alias("revenue"))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1)
        series[rows["month"] - first] = rows["revenue"]
        starts = level_starts(series)
        levels = [part.mean() for part in np.split(series, starts)]
        return pd.DataFrame({"categoria": rows["categoria"].iloc[0], "month": [first + s for s in starts],
                             "level_before": levels[:-1], "level_after": levels[1:]})

    found = monthly.groupBy("categoria").applyInPandas(shifts, "categoria string, month int, level_before double, level_after double")
    return found.withColumn("month", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
