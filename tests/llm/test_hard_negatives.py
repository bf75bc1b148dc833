"""Hard negatives against the scores of all pairs, and how few scores close anchors need."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rutalake.llm import hard_negatives
from rutalake.llm.topk import whole_components


def expected(rows):
    found = set()
    for anchor, label, own in rows:
        if anchor % 50:
            continue
        scores = sorted((-int(np.dot(own, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block", [hard_negatives.VECTOR_BLOCK, 60])
def test_equals_the_scores_of_all_pairs(spark, monkeypatch, block):
    """Components have few values, so many scores are equal; half of the vectors have one label."""
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 3)
    monkeypatch.setattr(hard_negatives, "_STEP", 32)
    draw = random.Random(6)
    rows = [(i, draw.choice([0, 0, 1, 2]), [draw.choice([-0.5, 0.25, 1.0]) for _ in range(6)]) for i in range(401)]
    odd = [(450, None, [1.0]), (500, 1, None), (550, 1, [1.0, None]), (600, 1, [float("inf")]), (650, 9, [1.0] * 6), (None, 1, [1.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, label int, embedding array<float>, vectors string, across int")
    whole = [(i, label, [int(256 * x) for x in v]) for i, label, v in [*rows, odd[4]]]
    assert {tuple(r) for r in hard_negatives.mined_negatives(table).collect()} == expected(whole)
    assert hard_negatives.mined_negatives(table.limit(0)).isEmpty()


def test_bounds_spare_scores_of_close_anchors():
    """Anchors lie close together and few vectors near them, so most scores need not be computed."""
    draw = np.random.default_rng(3)
    anchors = (draw.normal([1000] + [0] * 15, 5, (200, 16))).astype(np.int64)
    vectors = draw.normal(0, 50, (2000, 16)).astype(np.int64)
    vectors[:20, 0] += 900
    low, high = np.full(200, 500_000), np.full(200, 2_000_000)
    tree = hard_negatives.AnchorTree(anchors)
    found, full = tree.scores(vectors, low, high), anchors[tree.order] @ vectors.T
    inside = (full >= 500_000) & (full <= 2_000_000)
    computed = found > -(2**63)
    assert (found[computed] == full[computed]).all() and (computed | ~inside).all()
    assert inside.any() and computed.mean() < 0.05


def test_large_components_stay_exact(spark):
    """Products beyond 2^53 would be rounded as doubles."""
    rows = [(i, i % 2, [float(2**22 + 3 * i), 1.0]) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").select(
        "vec_id", "label", whole_components(F.col("embedding")).alias("vector"))
    found = hard_negatives.mined(table, table.where("vec_id = 0")).collect()
    whole = [(i, label, [int(256 * x) for x in v]) for i, label, v in rows]
    assert {tuple(r) for r in found} == {r for r in expected(whole) if r[0] == 0}
