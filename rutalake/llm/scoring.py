"""Probability of documents under word models of the corpus.

Every word of the training documents is counted.  A gated recurrent network
tells the most frequent words apart and gives the chance of any other word,
which the counts then divide among those.  The network learns from all
training documents: each task trains a copy on its part of them, and the
copies are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake.llm.gated_model import SIZE, WORDS, GatedModel, first_weights
from rutalake.session import run_folder, stage

#: Frequent words whose counts every task knows; the counts of others come by a join.
KNOWN_WORDS = 1 << 16
#: Hundredths of the training documents that each round learns from, one after the other.
ROUNDS = (10, 90)
_END = 0
_REMEMBERED = 200_000
_PART = 1024


class _Numbers(dict):
    """Number of each word: its rank if it is frequent, else its 64-bit hash."""

    def __init__(self, ranks: dict[int, int]):
        self._ranks = ranks

    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh64_intdigest(word) - (1 << 63)
        number = self._ranks.get(key, key)
        if len(self) < _REMEMBERED:
            self[word] = number
        return number

    def of(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def word_counts(documents: DataFrame) -> DataFrame:
    """Rows (word, n): how often each word occurs, by the word's 64-bit hash; each text's end counts as ``_END``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update((text.as_py() or b"").lower().split())
            words = [_END, *(xxhash.xxh64_intdigest(w) - (1 << 63) for w in found)]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.int64()), "n": pa.array([len(batch), *found.values()], pa.int64())})

    return documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trained(documents: DataFrame, weights: np.ndarray, ranks: dict[int, int]) -> np.ndarray:
    """``weights`` after one pass over the documents, averaged over the tasks by their words."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, model, seen = _Numbers(ranks), GatedModel(weights), 0
        for batch in batches:
            texts = [_model_words(numbers.of(t.as_py() or b""), ranks) for t in batch["text"]]
            seen += sum(map(len, texts))
            model.train(texts)
        if seen:
            parts = np.array_split(model.flat.astype(np.float64) * seen, -(-SIZE // _PART))
            yield pa.RecordBatch.from_pydict({"part": list(range(len(parts))), "seen": [seen] * len(parts), "total": pa.array(parts, pa.list_(pa.float64()))})

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([x.as_py() for x in rows["total"]], 0)
        return pa.table({"part": rows["part"][:1], "seen": [sum(rows["seen"].to_pylist())], "total": pa.array([total], pa.list_(pa.float64()))})

    kind = "part long, seen long, total array<double>"
    copies = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(learn, kind)
    parts = copies.groupBy("part").applyInArrow(add, kind).orderBy("part").collect()  # one set of weights
    return np.concatenate([np.array(p.total) / p.seen for p in parts]).astype(np.float32) if parts else weights


def _model_words(numbers: np.ndarray, ranks: dict[int, int]) -> np.ndarray:
    """A text's words as the network knows them, with its end."""
    end = ranks.get(_END, WORDS)
    return np.append(np.where((numbers >= 0) & (numbers < WORDS), numbers, WORDS), min(end, WORDS)).astype(np.int32)


def score_documents(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    A document is held out of all learning if the CRC-32 of its id leaves 1
    when divided by 5.  Words are split at ASCII white space, with A-Z in
    lower case; every text has one end more, so NULL and empty texts have one
    token.  ``base_score`` is log10 of the text's probability by smoothed word
    counts, ``score`` the same by the network.
    """
    folder = run_folder(documents.sparkSession, "scoring")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    training = documents.where(~held_out)
    counts = stage(word_counts(training), "counts", folder)
    n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    ranks, known = {row.word: rank for rank, row in enumerate(frequent)}, np.array([row.n for row in frequent], float)
    other_tokens, other_words = n_tokens - int(known[:WORDS].sum()), n_words - len(known[:WORDS])

    weights, low = first_weights(known[:WORDS], other_tokens), 0
    for share in ROUNDS:
        place = F.pmod(F.xxhash64("doc_id"), F.lit(sum(ROUNDS)))
        weights, low = _trained(training.where((place >= low) & (place < low + share)), weights, ranks), low + share

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, model, logs = _Numbers(ranks), GatedModel(weights), np.log10(np.append(known, 0) + 0.5)
        end = ranks.get(_END, len(known))
        for batch in batches:
            texts = [np.append(numbers.of(t.as_py() or b""), end) for t in batch["text"]]
            ranked = [t[(t >= 0) & (t < len(logs))] for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": [len(t) for t in texts], "n_ranked": [int((r < len(known)).sum()) for r in ranked],
                "network": model.score([_model_words(t[:-1], ranks) for t in texts]),
                "ranked": [float(logs[r].sum()) for r in ranked],
                "divided": [float(logs[r[r >= WORDS]].sum()) for r in ranked],
                "n_divided": [len(t) - int((r < WORDS).sum()) for t, r in zip(texts, ranked, strict=True)],
                "others": pa.array([t[(t < 0) | (t >= len(logs))] for t in texts], pa.list_(pa.int64())),
            })

    measured = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        measure, "doc_id long, n_tokens long, n_ranked long, network double, ranked double, divided double, n_divided long, others array<long>")
    rows = stage(measured.withColumn("row", F.monotonically_increasing_id()), "measured", folder)
    rare = rows.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"), F.count("n").alias("n_rare"))
    rare_log, size = F.coalesce("rare", F.lit(0.0)), n_tokens + 0.5 * (n_words + 1)
    other_size = other_tokens + 0.5 * (other_words + 1)
    return rows.drop("others").join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("n_ranked") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("ranked") + rare_log - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("network") + F.col("divided") + rare_log - F.col("n_divided") * float(np.log10(other_size))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under the corpus's word models."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
