"""Ranked search against scores of all documents, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rutalake.llm import search

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or "")))


def expected(documents, items):
    found = [(doc_id, terms(text)) for doc_id, text in documents if terms(text)]
    length, frequency = sum(sum(t.values()) for _, t in found), Counter(term for _, t in found for term in t)
    rows = []
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * len(found) + 2) / (2 * frequency[t] + 1))) for t in terms(text)}
        scores = []
        for doc_id, counts in found:
            m = 10 + 90 * sum(counts.values()) * len(found) // length
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in weight.keys() & counts.keys())
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:10], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [search.SHARD_DOCUMENTS, 20])
def test_equals_the_scores_of_all_documents(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Été", "été", "𝒳y", "a_b", "A", "x-1"]
    documents = [(i, " ".join(draw.choices(words, range(1, 47), k=draw.randrange(1, 60)))) for i in range(150)]
    documents += [(200, documents[3][1]), (3, documents[3][1]), (None, documents[3][1]), (201, None), (202, ""), (203, " \n--"), (204, "w40 " * 30_000)]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(12)] + [(50, None), (51, "unknown"), (52, "")]
    texts = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, term string, row int")
    found = search.ranked(texts, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(documents, items)


def test_empty_tables_find_nothing(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = documents.withColumnRenamed("doc_id", "item_id")
    assert search.ranked(documents.limit(0), items).isEmpty()
    assert search.ranked(documents, items.limit(0)).isEmpty()


def test_lists_are_read_only_until_no_document_can_rank():
    """Few documents have high impacts, so the tops of the lists decide."""
    documents = np.arange(5000)
    impacts = np.where(documents % 500 == 7, 1000, documents % 50)
    postings = pa.table({"id": np.tile(documents, 2), "row": np.tile(documents, 2), "term": pa.array([b"a"] * 5000 + [b"b"] * 5000),
                         "impact": np.concatenate([impacts, impacts])})
    places, scores, scored = search.ImpactLists(postings).best([b"a", b"b", b"c"], 5)
    assert postings["id"].to_numpy()[places].tolist() == [7, 507, 1007, 1507, 2007] and set(scores) == {2000}
    assert scored < 50
