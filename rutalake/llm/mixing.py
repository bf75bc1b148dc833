"""Mix the sources of a corpus to target weights by repeating and leaving out whole documents.

Every document gets a number of copies whose mean is the source's ratio of
target to size.  The fractional part is settled by pivotal rounding: two
documents' probabilities are paired and mass moves between them at random
until one of them is 0 or 1.  So a source's total stays at its target but for
the difference in size of paired documents, and pairs are alike in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.session import run_folder, stage

#: Weights of the sources in order of their names, repeating; NULL comes last.
WEIGHTS = (5, 2, 1)
#: A source's target, and a document's copies, stop at this many times the size.
MOST_COPIES = 3
#: Open probabilities that one node of the reduction tree settles.
FAN_IN = 64


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size), a row for each source, with the column ``target``.

    The targets share the size of all sources by weight.  What a target would
    exceed ``MOST_COPIES`` times its source's size goes to the others by
    weight, until none is above.  Only totals reach the driver.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = stage(sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))), "sources")
    most = MOST_COPIES * F.col("source_size")
    rate, before = 0.0, None
    while rate != before:
        capped = most <= rate * F.col("weight")
        free = weighed.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(capped, most)), F.lit(0)),
                           F.sum(F.when(~capped, F.col("weight")))).first()
        rate, before = (free[0] / free[1] if free[1] else rate), rate
    return weighed.select("source", "source_size", F.least(most.cast("double"), rate * F.col("weight")).alias("target"))


def _settle(items: Column, seed: int) -> Column:
    """Items with 0 < p < 1, paired one after the other: every p becomes 0 or 1 but for one, the last."""

    def draw(a: Column, b: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), a["doc_id"], b["doc_id"]), F.lit(1 << 52)) / F.lit(float(1 << 52))

    def pair(state: Column, item: Column) -> Column:
        held, total = state["held"], state["held"]["p"] + item["p"]
        low, high = F.greatest(total - 1, F.lit(0.0)), F.least(total, F.lit(1.0))
        up = draw(held, item) * (high - low) < held["p"] - low  # keeps the mean of both
        first, second = held.withField("p", F.when(up, high).otherwise(low)), item.withField("p", F.when(up, low).otherwise(high))
        stays = (total != 1) & (up == (total < 1))  # then the held item is the one between 0 and 1
        return F.struct(F.concat(state["done"], F.array(F.when(stays, second).otherwise(first))).alias("done"),
                        F.when(stays, first).otherwise(second).alias("held"))

    start = F.struct(F.slice(items, 1, 0).alias("done"), items[0].alias("held"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, pair,
                       lambda state: F.concat(state["done"], F.array(state["held"])))


def _reduced(level: DataFrame, seed: int, *keys: str) -> DataFrame:
    """The open items of each node settled, nodes numbered for the next level."""
    grouped = level.where(_OPEN).groupBy("item.source", *keys).agg(F.sort_array(F.collect_list("item")).alias("items"))
    at = {key: F.col(key) for key in keys} or {"like": F.lit(0), "node": F.lit(0)}
    return grouped.select(F.explode(_settle(F.col("items"), seed)).alias("item"), at["like"].alias("like"),
                          F.floor(at["node"] / FAN_IN).alias("node"))


_OPEN = "item.p > 0 and item.p < 1"


def copies(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Rows (doc_id, source, size) with source_size, target and ``copies``, a whole number from 0 to ``MOST_COPIES``.

    Documents of a source and of like size are dealt to the leaves of a
    reduction tree.  Each node settles its documents but one, which goes on
    to the next level; the last one of a source is settled by chance alone.
    Sources without words get no copies.  Equal input and seed give equal
    copies.
    """
    folder = run_folder(sized.sparkSession, "mixing")
    like = F.round(2 * F.log2(F.col("size") + 1)).cast("int")
    sized = stage(sized.select("doc_id", "source", "size", like.alias("like")), "sized", folder)
    groups = stage(sized.groupBy("source", "like").agg(F.count("*").alias("n"), F.sum("size").alias("total")), "groups", folder)
    targets = source_targets(groups.groupBy("source").agg(F.sum("total").alias("source_size")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stage(groups.select(F.col("source").alias("_source"), F.col("like").alias("_like"), F.ceil(F.col("n") / FAN_IN).alias("nodes")).join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        "_source", "_like", "nodes", "source_size", "target", ratio.alias("ratio")), "plan", folder)
    own = F.col("source").eqNullSafe(F.col("_source")) & (F.col("like") == F.col("_like"))
    level = stage(sized.join(plan, own).select(
        F.struct("size", "doc_id", "source", "source_size", "target", F.floor("ratio").alias("whole"),
                 (F.col("ratio") - F.floor("ratio")).alias("p")).alias("item"),
        "like", F.pmod(F.xxhash64("doc_id"), "nodes").alias("node")), "items", folder)
    levels, nodes = [level], plan.agg(F.max("nodes")).first()[0] or 0
    while nodes:
        levels.append(stage(_reduced(levels[-1], seed + len(levels), "like", "node"), f"level-{len(levels)}", folder))
        nodes = 0 if nodes == 1 else -(-nodes // FAN_IN)
    levels.append(stage(_reduced(levels[-1], seed + len(levels)), "top", folder))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = levels[-1].where(_OPEN).select("item.*").withColumn("p", (chance < F.col("p")).cast("double"))
    for level in levels:
        rows = rows.unionByName(level.where(f"not ({_OPEN})").select("item.*"))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p")).cast("long").alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return copies(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them: left out, once, or repeated as equal rows.

    Rows of a source with equal doc_id and text are taken together.  Other
    rows that share a doc_id, or have none, are taken each for itself.
    """
    keyed = documents.withColumn("_unit", F.xxhash64("doc_id", "text"))
    units = keyed.groupBy(F.col("_unit").alias("doc_id"), "source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    taken = stage(copies(units).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies")), "taken")
    own = (F.col("_unit") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    # What is taken grows with the documents, so it is never broadcast; as the smaller side it is hashed, and texts aren't sorted.
    return keyed.join(taken.hint("shuffle_hash"), own).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
