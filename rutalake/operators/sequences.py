"""Ordered computations that stay parallel when one key is hot.

A window partitioned only by a truck or a customer sends every row of that
key to one task; a single truck can hold a large share of all readings.
These helpers split such work in two levels instead:

* within a (key, day) bucket, an ordinary window does the ordered work, so a
  task holds at most one key's day of rows;
* across buckets, a small per-bucket summary (one row per key and day,
  bounded by the time span, not by the data volume) carries values forward.

Global prefix sums (ranks over all customers) use the same idea with the
partitions of a range-partitioned sort as buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rutalake.session import stage


def _renamed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def _null_safe_on(cols: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in cols])


def _with_part(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """Add never-NULL columns that identify (key, bucket) groups.

    Each key becomes a NULL flag and its text with NULL as empty text, so
    equality on these plain columns matches NULL keys to each other.  The
    window partitioning and the join back use the same columns, so the rows
    are shuffled once.
    """
    parts = []
    for i, k in enumerate([*keys, "_bucket_value"]):
        c = bucket if k == "_bucket_value" else F.col(k)
        df = df.withColumn(f"_pn{i}", c.isNull()).withColumn(f"_pv{i}", F.coalesce(c.cast("string"), F.lit("")))
        parts += [f"_pn{i}", f"_pv{i}"]
    return df, parts


def _same_part(parts: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(p) == F.col(prefix + p) for p in parts])


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    out: str,
    inclusive: bool = True,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows of the same key.

    Rows are ordered by ``order`` (its first item is the time the buckets are
    cut from, by calendar day unless ``bucket`` is given).  With
    ``inclusive`` the current row counts too.  Values must grow with the
    order for carry-forward use (times of earlier events), which makes the
    max the latest value.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    bucket_col = bucket if bucket is not None else F.to_date(order_cols[0])
    staged, parts = _with_part(df.withColumn("_value", value).withColumn("_bsort", bucket_col), keys, bucket_col)
    key_parts = parts[:-2]
    frame_end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*parts).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    staged = staged.withColumn("_within", F.max("_value").over(w_local))

    per_bucket = staged.groupBy(*parts).agg(F.max("_value").alias("_bucket_max"), F.max("_bsort").alias("_bsort"))
    w_carry = Window.partitionBy(*key_parts).orderBy("_bsort").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*parts, F.max("_bucket_max").over(w_carry).alias("_carried"))
    carried = _renamed(carried, parts, "_c")
    joined = staged.join(carried, _same_part(parts, "_c"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("_within"), F.col("_carried")).alias(out),
    )


def gap_runs(df: DataFrame, keys: Sequence[str], ts: str, gap: str, out: str = "run_start") -> DataFrame:
    """Add ``out``: the start time of the run each row belongs to.

    A run is a maximal sequence of one key's rows, ordered by ``ts``, where
    no step between consecutive rows exceeds ``gap`` (a Spark interval text
    such as ``"30 minutes"``); exactly ``gap`` continues the run.

    One pass over the rows, partitioned by (key, day): each row's step from
    its predecessor inside the day marks the runs that start inside the day.
    A per-(key, day) summary (first and last time, last start inside the
    day) decides whether each day's first row starts a run and which run is
    open when the day begins; that summary is joined back to the rows on the
    same partitioning.
    """
    limit = F.expr(f"INTERVAL {gap}")
    t = F.col(ts)
    staged, parts = _with_part(df.withColumn("_bsort", F.to_date(t)), keys, F.to_date(t))
    key_parts = parts[:-2]
    w_rows = Window.partitionBy(*parts).orderBy(t)
    prev = F.lag(t).over(w_rows)
    staged = staged.withColumn("_inner_start", F.when(prev.isNotNull() & (t > prev + limit), t))
    w_upto = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_inner_open", F.max("_inner_start").over(w_upto))

    days = staged.groupBy(*parts).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.max("_inner_start").alias("_last_inner"),
        F.max("_bsort").alias("_bsort"),
    )
    w_days = Window.partitionBy(*key_parts).orderBy("_bsort")
    prev_last = F.lag("_last").over(w_days)
    days = days.withColumn(
        "_opens", F.when(prev_last.isNull() | (F.col("_first") > prev_last + limit), F.col("_first"))
    )
    days = days.withColumn("_day_last_start", F.coalesce("_last_inner", "_opens"))
    carried = F.max("_day_last_start").over(w_days.rowsBetween(Window.unboundedPreceding, -1))
    days = _renamed(days.select(*parts, F.coalesce(F.col("_opens"), carried).alias("_entry")), parts, "_d")

    joined = staged.join(days, _same_part(parts, "_d"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col("_inner_open"), F.col("_entry")).alias(out)
    )


def ordered_prefix(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums along a total ``order`` within ``partition_by``.

    The rows are range-partitioned by the sort; each partition computes local
    running sums, and per-partition totals give each group that continues
    from earlier partitions its offset.  Such groups number at most one per
    partition, so the offsets broadcast is bounded by the partition count.
    No step moves all rows of a group into one task.
    """
    sorted_df = df.orderBy(*[F.col(p).asc_nulls_first() for p in partition_by], *order)
    keyed = sorted_df.withColumn("_pid", F.spark_partition_id())
    for name, c in sums.items():
        keyed = keyed.withColumn(f"_v_{name}", c)
    # Written once: a second sort for the totals could draw other range borders.
    keyed = stage(keyed, "sorted")
    w_local = Window.partitionBy("_pid", *partition_by).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.select(
        "*", *[F.sum(f"_v_{n}").over(w_local).alias(f"_local_{n}") for n in sums]
    )
    totals = keyed.groupBy("_pid", *partition_by).agg(
        *[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in sums]
    )
    w_off = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *partition_by,
        F.count(F.lit(1)).over(w_off).alias("_earlier"),
        *[F.sum(f"_tot_{n}").over(w_off).alias(f"_off_{n}") for n in sums],
    )
    # Only a group that began in an earlier partition needs an offset, and
    # each partition holds at most one such group (its first): the broadcast
    # side is bounded by the partition count, not by the number of groups.
    offsets = offsets.where(F.col("_earlier") > 0).drop("_earlier")
    offsets = F.broadcast(_renamed(offsets, ["_pid", *partition_by], "_o"))
    joined = local.join(offsets, _null_safe_on(["_pid", *partition_by], "_o"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            (F.col(f"_local_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0))).alias(n)
            for n in sums
        ],
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    out: str = "rank",
    salt_buckets: int = 64,
    salt_on: str | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by a total ``order``, ranked 1..k.

    Rows are first ranked inside (group, salt) buckets, where the salt is a
    hash of ``salt_on``; only the top ``k`` of each bucket reach the final
    ranking, so a group with few distinct values (such as eight categories)
    still spreads over many tasks.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salt_buckets)) if salt_on else F.lit(0)
    staged = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = pre.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k)
    return ranked.drop("_salt", "_r1")


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Continuous percentiles per group, exact, without collecting a group in one task.

    For each quantile q the value sits at 0-based position q x (n - 1) of the
    group's sorted values, interpolating linearly between neighbours.  Values
    are sorted by a range-partitioned sort and numbered with
    :func:`ordered_prefix`; only the (at most two) rows around each position
    are kept and combined per group.
    """
    rows = df.where(F.col(value).isNotNull()).select(*group, value)
    counts = rows.groupBy(F.struct(*group).alias("_gkey")).agg(F.count(F.lit(1)).alias("_n"))
    numbered = ordered_prefix(rows, [F.col(value).asc()], {"_pos": F.lit(1).cast("long")}, partition_by=group)
    # One struct key: NULL groups match each other and the join stays an equi-join.
    located = numbered.join(counts, F.struct(*group) == F.col("_gkey"))
    keep = None
    aggs = []
    for name, q in quantiles.items():
        exact = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(exact) + 1
        hi = F.ceil(exact) + 1
        frac = exact - F.floor(exact)
        at_lo = F.max(F.when(F.col("_pos") == lo, F.col(value)))
        at_hi = F.max(F.when(F.col("_pos") == hi, F.col(value)))
        cond = (F.col("_pos") == lo) | (F.col("_pos") == hi)
        keep = cond if keep is None else keep | cond
        aggs.append((name, at_lo, at_hi, F.first(frac)))
    picked = located.where(keep).groupBy(*group).agg(
        F.first("_n").alias("n"),
        *[a.alias(f"_lo_{n}") for n, a, _, _ in aggs],
        *[b.alias(f"_hi_{n}") for n, _, b, _ in aggs],
        *[f.alias(f"_f_{n}") for n, _, _, f in aggs],
    )
    return picked.select(
        *group, "n",
        *[
            (F.col(f"_lo_{n}") + F.col(f"_f_{n}") * (F.col(f"_hi_{n}") - F.col(f"_lo_{n}"))).alias(n)
            for n in quantiles
        ],
    )
