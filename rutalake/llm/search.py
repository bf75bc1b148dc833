"""Ranked search for passages in a corpus, by the terms that they share with documents.

Every term has a list of its documents by falling impact, which is what the
term adds to their scores.  The lists are kept in shards of whole documents,
so that each shard answers a query alone and a frequent term is spread over
all of them.  Within a shard the Best Position Algorithm reads only the tops
of the lists, and the best answers of all shards are ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.session import run_folder, stage

BEST = 10
#: Documents whose lists are searched together.
SHARD_DOCUMENTS = 8192
#: Entries of a list that the first step reads; each further step reads twice as many.
_FIRST_READ = 4
#: Rows that leave a task together, unless a single document has more terms.
_BLOCK = 1 << 16
#: A-Z in lower case, and all that is no letter, digit or part of a longer character as a space.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def term_counts(texts: DataFrame) -> DataFrame:
    """Rows (id, row, n, term, tf) for rows (id, row, text): each term of a text with how often it occurs.

    Terms are runs of letters and digits, where all characters beyond ASCII
    count as letters; only A-Z are changed to lower case.  ``n`` is the number
    of all terms of the text.  One row for each text has the empty term, so
    that texts without terms are not lost; its ``tf`` is 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times, places, totals = [], [], [], []
            for place, text in enumerate(batch["text"]):
                words = (text.as_py() or b"").translate(_TERMS).split()
                found = Counter(words)
                terms += [b"", *found]
                times += [0, *found.values()]
                places.append(len(found) + 1)
                totals.append(len(words))
                if len(terms) >= _BLOCK or place == len(batch) - 1:
                    first = place + 1 - len(places)
                    at = np.repeat(np.arange(len(places)), places)
                    ids = batch.select(["id", "row"]).slice(first, len(places)).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [ids["id"], ids["row"], pa.array(np.array(totals)[at]), pa.array(terms, pa.binary()), pa.array(times, pa.int64())],
                        ["id", "row", "n", "term", "tf"])
                    terms, times, places, totals = [], [], [], []

    return texts.select(F.col("id").cast("long"), "row", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "id long, row long, n long, term binary, tf long")


class ImpactLists:
    """The impact lists of one shard, and the places of each document in them.

    ``postings`` has the columns term, id, row and impact.  Documents are
    numbered by id, those without one last, so that of equal scores the
    smaller number comes first.
    """

    def __init__(self, postings: pa.Table):
        rows = postings["row"].to_numpy()
        ids = postings["id"].combine_chunks()
        missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        order = np.lexsort((rows, ids, missing))
        self.document = np.empty(len(rows), np.int64)
        self.document[order] = np.cumsum(np.diff(rows[order], prepend=rows[order[:1]]) != 0)
        terms = pc.dictionary_encode(postings["term"].combine_chunks())
        self.terms = {term: number for number, term in enumerate(terms.dictionary.to_pylist())}
        term, impact = terms.indices.to_numpy(), postings["impact"].to_numpy()
        by_impact = np.lexsort((self.document, -impact, term))
        self.term, self.impact, self.document = term[by_impact], impact[by_impact], self.document[by_impact]
        self.source = by_impact
        self.first = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        self._places = np.argsort(self.document, kind="stable")
        self._of = np.searchsorted(self.document[self._places], np.arange(self.document.max(initial=-1) + 2))

    def _direct(self, documents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents in the wanted lists, and their complete scores."""
        low, size = self._of[documents], self._of[documents + 1] - self._of[documents]
        ends = np.cumsum(size)
        places = self._places[np.arange(size.sum()) + np.repeat(low - ends + size, size)]
        counts = wanted[self.term[places]]
        sums = np.concatenate([[0], np.cumsum(np.where(counts, self.impact[places], 0))])
        return places[counts], sums[ends] - sums[ends - size]

    def best(self, terms: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places of the ``k`` best documents with scores above 0, their scores, and how many documents were scored.

        Each step reads on in every list from its best position, the first
        one not seen yet.  The documents found there are looked up in all
        lists, and these places count as seen as well.  No document that is
        left can score more than the impacts at the best positions together.
        """
        lists = np.array(sorted(self.terms[t] for t in set(terms) if t in self.terms), np.int64)
        wanted = np.zeros(len(self.terms), bool)
        wanted[lists] = True
        at, end = self.first[lists].copy(), self.first[lists + 1]
        seen = np.zeros(len(self.term), bool)
        found, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), _FIRST_READ
        scored = 0
        while (open_lists := at < end).any():
            if len(scores) == k and scores[-1] > self.impact[at[open_lists]].sum():
                break
            ahead = np.concatenate([np.arange(a, min(a + read, b)) for a, b in zip(at, end, strict=True)])
            fresh = np.unique(self.document[ahead[~seen[ahead]]])
            places, totals = self._direct(fresh, wanted)
            seen[places] = True
            scored += len(fresh)
            found, scores = np.concatenate([found, fresh]), np.concatenate([scores, totals])
            top = np.lexsort((found, -scores))[:k]
            found, scores = found[top], scores[top]
            for i in np.flatnonzero(open_lists):
                rest = seen[at[i]:end[i]]
                at[i] = end[i] if rest.all() else at[i] + rest.argmin()
            read *= 2
        found, scores = found[scores > 0], scores[scores > 0]
        return self.source[self._places[self._of[found]]], scores, scored


def _answers(postings: pa.Table, items: pa.Table) -> pa.Table:
    """The best documents of one shard for each item."""
    lists = ImpactLists(postings)
    parts = []
    for item, terms in zip(items["item_id"], items["terms"].to_pylist(), strict=True):
        places, scores, _ = lists.best(terms, BEST)
        found = postings.select(["id", "row"]).take(pa.array(places))
        parts.append(pa.table({"item_id": pa.array([item.as_py()] * len(scores), pa.int64()), "doc_id": found["id"],
                               "row": found["row"], "score": pa.array(scores, pa.int64())}))
    return pa.concat_tables(parts)


def ranked(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): each item's ``BEST`` documents with a score above 0.

    ``documents`` has doc_id and text, ``items`` item_id and text.  Rare terms
    weigh more, further occurrences of a term add less, and long documents
    count less.  Equal scores are ranked by doc_id, those without one last.
    Rows that repeat are documents of their own; items that share an id are
    one item with the terms of all.  Texts without terms, or NULL, find
    nothing and are not found.
    """
    folder = run_folder(documents.sparkSession, "search")
    asked = stage(term_counts(items.select(F.col("item_id").alias("id"), F.lit(0).cast("long").alias("row"), "text")).groupBy(
        F.col("id").alias("item_id")).agg(F.collect_set("term").alias("terms")), "items", folder)
    numbered = documents.select(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"), "text")
    # The empty term is in every document, and keeps the count of its terms.
    terms = asked.select(F.explode("terms").alias("term")).distinct()
    postings = stage(term_counts(numbered).join(terms, "term", "left_semi"), "postings", folder)
    total = postings.where("term = X'' and n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    postings = postings.where("term <> X''")
    frequency = postings.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * total.documents + 2) / (2 * F.col("df") + 1)))
    length = 10 + F.expr(f"(90 * n * {total.documents}L) div {total.terms or 1}L")
    shards = -(-total.documents // SHARD_DOCUMENTS) or 1
    impacts = postings.join(frequency.select("term", weight.alias("weight")), "term").withColumn("m", length).select(
        "id", "row", "term", F.expr("weight * ((1000000000 * tf) div (1000 * tf + 8 * m))").alias("impact"),
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    copies = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    answers = impacts.groupBy("shard").cogroup(copies.groupBy("shard")).applyInArrow(
        _answers, "item_id long, doc_id long, row long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return ranked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
