"""Hard negatives for contrastive training: near vectors of other labels, below each positive.

Anchors meet all vectors in blocks.  Within a block the anchors form a
spanning tree of short edges, and a vector's score with an anchor tells its
score with the anchor's child: they differ by the length of the edge times
the vector's norm at most.  Only where these bounds overlap the range of
scores that an anchor still looks for is the score computed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.llm.topk import whole_components
from rutalake.session import run_folder, stage

ANCHOR_EVERY = 50
POSITIVES, NEGATIVES = 5, 3
#: Share of the positive's score, in percent, that a negative has at least and at most.
LEAST, MOST = 50, 95
#: Vectors that meet in one task: so many anchors, so many others.
ANCHOR_BLOCK, VECTOR_BLOCK = 2048, 16384
#: Vectors whose scores with a block of anchors are held at once.
_STEP = 1024
#: Below every score.
_NONE = -(2**63)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return out


class AnchorTree:
    """Anchors in an order in which each one's parent comes before it, level by level.

    The tree is the shortest one that spans them, started from the first
    anchor.  ``order`` gives the anchors' places in the given rows.
    """

    def __init__(self, anchors: np.ndarray):
        points = anchors.astype(float)
        near, parent = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
        level, outside, new = np.zeros(len(points), np.int64), np.ones(len(points), bool), 0
        edges = np.zeros(len(points))
        squares = (points**2).sum(1)
        while True:
            outside[new] = False
            if not outside.any():
                break
            distance = np.sqrt(np.maximum(squares + squares[new] - 2 * points @ points[new], 0))
            closer = outside & (distance < near)
            near[closer], parent[closer] = distance[closer], new
            new = int(np.where(outside, near, np.inf).argmin())
            level[new] = level[parent[new]] + 1
            edges[new] = np.linalg.norm(points[new] - points[parent[new]])
        self.order = np.argsort(level, kind="stable")
        place = np.argsort(self.order)
        self.anchors, self.edges, self.parents = anchors[self.order], edges[self.order], place[parent[self.order]]
        self.levels = np.split(np.arange(len(anchors)), np.flatnonzero(np.diff(level[self.order])) + 1)

    def scores(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """(anchor, vector) scores where they can lie between ``low`` and ``high`` of the anchor, ``_NONE`` elsewhere.

        Scores that a double can't hold exactly are all computed as whole
        numbers, which takes longer.
        """
        if np.abs(self.anchors).max(initial=0) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] >= 2**53:
            return self.anchors @ vectors.T
        anchors, points = self.anchors.astype(float), vectors.astype(float)
        norms = np.sqrt((points**2).sum(1)) * (1 + 1e-9)  # rounded, so a little wider than they are
        found = np.full((len(anchors), len(points)), _NONE)
        least, most = np.full(found.shape, -np.inf), np.full(found.shape, np.inf)
        for depth, level in enumerate(self.levels):
            if depth:
                reach = self.edges[level, None] * norms
                least[level], most[level] = least[self.parents[level]] - reach, most[self.parents[level]] + reach
            needed = (most[level] >= low[level, None]) & (least[level] <= high[level, None])
            if needed.all():
                found[level] = least[level] = most[level] = anchors[level] @ points.T
                continue
            for anchor, columns in zip(level, needed, strict=True):
                if columns.any():
                    found[anchor, columns] = least[anchor, columns] = most[anchor, columns] = points[columns] @ anchors[anchor]
        return found


def _first(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and values of the ``k`` highest scores of each row, equal ones from left to right; spoils ``scores``."""
    rows, places, values = np.arange(len(scores)), [], []
    for _ in range(min(k, scores.shape[1])):
        places.append(scores.argmax(1))
        values.append(scores[rows, places[-1]])
        scores[rows, places[-1]] = _NONE
    return np.stack(places, 1), np.stack(values, 1)


def _steps(anchors: pa.Table, vectors: pa.Table):
    """The anchors' tree, its anchors as rows, and the vectors by id in steps of ids, labels and components."""
    width = max((t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (anchors, vectors)), default=0)
    tree = AnchorTree(_matrix(anchors["vector"], width))
    vectors = vectors.sort_by("vec_id")
    parts = ((v["vec_id"].to_numpy(), v["label"].to_numpy(), _matrix(v["vector"], width))
             for v in (vectors.slice(at, _STEP) for at in range(0, len(vectors), _STEP)))
    return tree, anchors.take(pa.array(tree.order)), parts


def _kept(ids: np.ndarray, best: np.ndarray, new_ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of what an anchor has and of later ids; as many as it has places for."""
    places, values = _first(np.concatenate([best, scores], 1), best.shape[1])
    return np.take_along_axis(np.concatenate([ids, np.broadcast_to(new_ids, scores.shape)], 1), places, 1), values


def _positives(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
    """The best other vectors of each anchor; all have its label."""
    tree, anchors, parts = _steps(anchors, vectors)
    own = anchors["anchor_id"].to_numpy()
    ids, best = np.zeros((len(own), POSITIVES), np.int64), np.full((len(own), POSITIVES), _NONE)
    for numbers, _, points in parts:
        scores = tree.scores(points, best[:, -1], np.full(len(own), np.inf))
        scores[own[:, None] == numbers] = _NONE
        ids, best = _kept(ids, best, numbers, scores)
    rows, places = np.nonzero(best > _NONE)
    return pa.table({"anchor_id": own[rows], "positive_id": ids[rows, places], "score": best[rows, places]})


def _negatives(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
    """The best vectors of other labels for each anchor and positive, in the range below the positive's score."""
    tree, anchors, parts = _steps(anchors, vectors)
    positives = anchors["positives"].to_pylist()
    own, labels = (anchors[name].to_numpy() for name in ("anchor_id", "label"))
    wanted = np.full((len(own), POSITIVES), _NONE)
    for row, found in enumerate(positives):
        wanted[row, :len(found)] = [p["score"] for p in found]
    some = wanted > _NONE
    low = np.where(some, -(-LEAST * np.where(some, wanted, 0) // 100), -_NONE - 1)
    high = np.where(some, MOST * np.where(some, wanted, 0) // 100, _NONE)
    ids = [np.zeros((len(own), NEGATIVES), np.int64) for _ in range(POSITIVES)]
    best = [np.full((len(own), NEGATIVES), _NONE) for _ in range(POSITIVES)]
    for numbers, kinds, points in parts:
        open_from = np.min([np.maximum(low[:, j], best[j][:, -1]) for j in range(POSITIVES)], 0)
        scores = tree.scores(points, open_from, high.max(1))
        scores[labels[:, None] == kinds] = _NONE
        for j in range(POSITIVES):
            fits = (scores >= low[:, j, None]) & (scores <= high[:, j, None])
            ids[j], best[j] = _kept(ids[j], best[j], numbers, np.where(fits, scores, _NONE))
    parts = []
    for j in range(POSITIVES):
        rows, places = np.nonzero(best[j] > _NONE)
        parts.append(pa.table({"anchor_id": own[rows], "positive_id": np.array([positives[r][j]["positive_id"] for r in rows], np.int64),
                               "negative_id": ids[j][rows, places], "positive_score": wanted[rows, j], "negative_score": best[j][rows, places]}))
    return pa.concat_tables(parts)


def mined(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have rows (vec_id, label, vector) with whole components;
    shorter vectors count as ending in zeros.  An anchor's positives are the
    ``POSITIVES`` vectors of its label with the highest inner products, its
    own id left out.  For each of them the ``NEGATIVES`` highest vectors of
    other labels are given that score from ``LEAST`` to ``MOST`` percent of
    the positive's score.  Equal scores go by vec_id.  Rows with a NULL take
    no part.  Of anchors with one id the smallest row counts, while other rows
    that repeat each count.
    """
    folder = run_folder(vectors.sparkSession, "negatives")
    usable = "vec_id is not null and label is not null and vector is not null"
    vectors = stage(vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), "vector"), "vectors", folder)
    anchors = stage(anchors.where(usable).groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("anchor_id", "row.*"), "anchors", folder)

    def dealt(table: DataFrame, key: str, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        return table.withColumn(names[0], F.pmod(F.xxhash64(key), F.col(own))).withColumn(
            names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop(own, other)

    def met(left: DataFrame, right: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
        return dealt(left, "anchor_id", "across", "down", ("a", "v")).groupBy("a", "v", *keys).cogroup(
            dealt(right, "vec_id", "down", "across", ("v", "a")).groupBy("a", "v", *keys)).applyInArrow(function, schema)

    def blocks(rows: str, size: int) -> F.Column:
        return F.ceil(F.col(rows) / size)

    sizes = vectors.groupBy("label").agg(F.count("*").alias("vectors")).join(
        anchors.groupBy("label").agg(F.count("*").alias("anchors")), "label")
    sizes = stage(sizes.select("label", blocks("anchors", ANCHOR_BLOCK).alias("across"), blocks("vectors", VECTOR_BLOCK).alias("down")), "sizes", folder)
    near = met(anchors.join(sizes, "label"), vectors.join(sizes, "label"), ["label"], _positives, "anchor_id long, positive_id long, score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    positives = near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= POSITIVES).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("positives"))
    asked = stage(anchors.join(positives, "anchor_id"), "asked", folder)
    across, down = (F.lit(-(-table.count() // size) or 1).cast("long") for table, size in ((asked, ANCHOR_BLOCK), (vectors, VECTOR_BLOCK)))
    found = met(*(table.withColumns({"across": across, "down": down}) for table in (asked, vectors)), [], _negatives,
                "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every vector of ``embeddings`` whose id is divisible by ``ANCHOR_EVERY``."""
    vectors = embeddings.select("vec_id", "label", whole_components(F.col("embedding")).alias("vector"))
    return mined(vectors, vectors.where(F.col("vec_id") % ANCHOR_EVERY == 0))
