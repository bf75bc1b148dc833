"""Exact nearest vectors by inner product, with a threshold that spares most complete scores.

The components are split into segments, each giving a list of partial scores.
First, each query meets one block of the vectors, and the best of its lists
are scored completely; the k-th best of them is a cutoff that no result can
lie below.  A vector whose total reaches the cutoff must reach an equal share
of it in one segment at least, so in the second phase the lists of all
vectors give only such entries.  Their totals are resolved in the third.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.session import run_folder, stage

NEAREST = 5
QUERY_EVERY = 50
SCALE = 256
SEGMENTS = 2
#: Vectors that meet in one task: so many queries, so many candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
#: Queries of a task whose lists are in memory at once.
_AT_ONCE = 256


def whole_components(embedding: Column) -> Column:
    """Each component times ``SCALE``, rounded down; NULL if a component or the vector is NULL or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(SCALE * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _heads(parts: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
    """First phase: the best entries of each list, one more than asked for, as a query's own row may be among them."""
    entries = np.zeros(parts.shape[1:], bool)
    for part in parts:
        top = np.argpartition(part, -min(NEAREST + 1, part.shape[1]), 1)[:, -NEAREST - 1:]
        np.put_along_axis(entries, top, True, 1)
    return entries


def _sufficient(parts: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
    """Second phase: entries with their share of the cutoff in some list; all where a query has no cutoff."""
    share = cutoff / SEGMENTS
    return (parts >= np.where(np.isfinite(cutoff), share - 1e-9 * np.abs(share), cutoff)[:, None]).any(0)


def _best(queries: pa.Table, vectors: pa.Table, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """Each query's ``NEAREST`` best of the entries that ``choose`` marks in the lists, the only ones scored completely."""
    width = max((x for t in (queries, vectors) for x in pc.list_value_length(t["vector"]).to_pylist()), default=0)
    left, right = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width >= 2**53:
        left, right = left.astype(np.int64), right.astype(np.int64)  # exact, but slower
    asked, given, found = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy(), []
    for start in range(0, len(asked) if len(given) else 0, _AT_ONCE):
        at = slice(start, start + _AT_ONCE)
        parts = np.stack([a @ b.T for a, b in zip(np.array_split(left[at], SEGMENTS, 1), np.array_split(right, SEGMENTS, 1), strict=True)])
        rows, columns = np.nonzero(choose(parts, queries["cutoff"].to_numpy()[at]) & (asked[at, None] != given))
        scores, ids = parts[:, rows, columns].sum(0).astype(np.int64), given[columns]
        order = np.lexsort((ids, -scores, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < NEAREST]
        found.append(pa.table({"query_id": asked[at][rows[order]], "vec_id": ids[order], "score": scores[order]}))
    return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's ``NEAREST`` other vectors, ties to the smaller id.

    Both tables have rows (vec_id, vector) of whole components; rows with NULL
    take no part, and shorter vectors count as ending in zeros.  Rows with the
    query's id are its own and no candidates; of several queries with one id
    any one counts.  All queries meet all vectors in blocks; each block of
    each table goes to every block of the other once.
    """
    folder = run_folder(vectors.sparkSession, "topk")
    vectors = stage(vectors.where("vec_id is not null and vector is not null"), "vectors", folder)
    queries = stage(queries.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), "vector"), "queries", folder)
    across, down = -(-queries.count() // QUERY_BLOCK) or 1, -(-vectors.count() // CANDIDATE_BLOCK) or 1

    q, v = F.pmod(F.xxhash64("query_id"), F.lit(across)), F.pmod(F.xxhash64("vec_id"), F.lit(down))

    def steps(first: Column, end: int, step: int) -> Column:
        """Numbers from ``first`` to below ``end``."""
        return F.explode(F.when(first < end, F.sequence(first, F.lit(end - 1).cast("long"), F.lit(step).cast("long"))))

    def met(asked: DataFrame, given: DataFrame, choose: Callable) -> DataFrame:
        return asked.groupBy("q", "v").cogroup(given.groupBy("q", "v")).applyInArrow(
            lambda a, b: _best(a, b, choose), "query_id long, vec_id long, score long")

    none, by_score = F.lit(0).cast("long"), Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    open_queries = queries.withColumn("cutoff", F.lit(float("-inf"))).withColumn("q", q).withColumn("v", F.col("q") % down)
    first = met(open_queries, vectors.withColumn("v", v).withColumn("q", steps(F.col("v"), across, down)), _heads)
    cutoffs = first.groupBy("query_id").agg(F.when(F.count("*") == NEAREST, F.min("score").cast("double")).alias("cutoff"))
    asked = stage(queries.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf")))), "asked", folder)
    best = met(asked.withColumn("q", q).withColumn("v", steps(none, down, 1)), vectors.withColumn("v", v).withColumn("q", steps(none, across, 1)), _sufficient)
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every vector whose id is divisible by ``QUERY_EVERY``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
