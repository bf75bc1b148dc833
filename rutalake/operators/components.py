"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rutalake.session import file_system, run_folder, stage

#: A node's links are dealt to this many parts when they meet the node's minimum.
PARTS = 16


def _linked_to_minimum(links: DataFrame) -> DataFrame:
    """Rows (node, other, least): each link with the smallest node beside or at ``node``.

    The minimum is combined before the shuffle.  It is then copied once per
    part, so that a hub with very many links is spread over several tasks.
    """
    least = (
        links.groupBy("node").agg(F.min("other").alias("least"))
        .select(F.col("node").alias("_n"), F.least("node", "least").alias("least"),
                F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_p"))
    )
    dealt = links.withColumn("_part", F.pmod(F.xxhash64("other"), F.lit(PARTS)).cast("int"))
    return dealt.join(least, (F.col("node") == F.col("_n")) & (F.col("_part") == F.col("_p"))).select(
        "node", "other", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that has a link to another one.

    ``links`` has two columns of one orderable type; direction and repeats do
    not matter, and rows with a NULL end are ignored.  ``component`` is the
    smallest node that can be reached.

    Large-star and small-star steps alternate: the first ties a node's larger
    neighbours to its smallest one, the second ties its smaller neighbours to
    the smallest.  The number of rounds grows with the logarithm of the graph,
    not with its diameter.  Every round is written to shared storage and the
    one before it is removed.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    pairs, seen, turn = stage(pairs, "round-0", folder), None, 0
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_minimum(both).where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _linked_to_minimum(large)
        tied = small.select("node", F.col("least").alias("other")).unionByName(
            small.where(F.col("other") != F.col("least")).select(
                F.col("other").alias("node"), F.col("least").alias("other"))).distinct()
        turn += 1
        pairs = stage(tied, f"round-{turn}", folder)
        files, old = file_system(spark, f"{folder}/round-{turn - 1}")
        files.delete(old, True)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            return pairs.select("node", F.col("other").alias("component")).unionByName(
                pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen = now
