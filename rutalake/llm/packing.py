"""Pack tokenized documents into training sequences with little padding.

Documents longer than a sequence give whole sequences first.  What remains of
each document is packed by cutting-stock column generation: a linear program
over the histogram of lengths finds the patterns (how many pieces of which
length fill one sequence) that need the fewest sequences.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.session import TEXT_ROWS, stage

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Tokens by which length classes differ; a class stands for its longest pieces.
CLASS_TOKENS = 16
#: The linear program stops this close to its optimum.
GAP = 0.005
#: Words whose ids a worker remembers.
_MEMORY = 500_000


#: Marks after a word that are tokenized apart from it; an apostrophe can join letters.
_MARKS = string.punctuation.replace("'", "")
#: A mark between a letter and white space is a word of its own, so that fewer words differ.
_MARK_AFTER_LETTER = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\xa0-\xb6\xb8-\xbf]))([,.;:!?])(?=\s)")
#: Bytes of text that are tokenized together, unless a single text is longer.
_BLOCK = 1 << 20


class WordTokenizer:
    """Ids of texts from a tokenizer whose tokens never cross white space, kept word by word.

    New words are encoded together.  Frequent ones come early and stay
    remembered, so most words of a corpus cost one look-up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, bytes] = {}

    def _slow(self, words: list[bytes]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only: encoded as one text, and cut after each token that ends a word."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) != len(words):
            return self._slow([w.encode() for w in words])
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        plain, other, found = {}, [], {}
        for word in words:
            text = word.decode()
            stem = text.rstrip(_MARKS)
            if stem.isalpha() and stem.lower().isalpha():
                plain[word] = stem, text[len(stem):]
            else:
                other.append(word)
        if plain:
            stems, marks = (list(dict.fromkeys(part)) for part in zip(*plain.values(), strict=True))
            ids = dict(zip(stems, self._letters(stems), strict=True))
            after = dict(zip(marks, self._slow([m.encode() for m in marks]), strict=True))
            found = {word: ids[stem] + after[mark] for word, (stem, mark) in plain.items()}
        if other:
            found.update(zip(other, self._slow(other), strict=True))
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [_MARK_AFTER_LETTER.sub(rb" \1", text.lower()).split() for text in texts]
        known, learned = self._known, {}
        new = set().union(*split).difference(known)
        if new:
            learned = self._learn(new)
            known.update(learned)
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        if len(known) > _MEMORY:
            for word in learned:
                del known[word]
        return found


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """A worker's tokenizer, which keeps the words it has learned from task to task."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Rows (doc_id, start, length, doc_tokens, ids): each document's ids, cut into pieces of a sequence at most.

    A document's ids are those of its text, and ``END_TOKEN``.  NULL counts as
    an empty text.  ``ids`` holds the piece's ids as little-endian 32-bit
    numbers; ``start`` counts the document's ids before it.
    """
    width = 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"]]
            numbers = batch["doc_id"].to_pylist()
            sizes = np.cumsum([len(t) for t in texts]) // _BLOCK
            borders = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for low, high in zip(borders, borders[1:], strict=False):
                rows = []
                for doc_id, data in zip(numbers[low:high], tokenizer.encode(texts[low:high]), strict=True):
                    data += END_TOKEN.to_bytes(4, "little")
                    rows += [(doc_id, at // 4, len(part := data[at:at + width]) // 4, len(data) // 4, part)
                             for at in range(0, len(data), width)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def cutting_patterns(demand: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern, so that pieces of all sizes find a place in few sequences.

    ``demand[s]`` pieces have size ``s``; a pattern maps sizes to numbers of
    pieces and fills ``capacity`` at most.  Each step prices a new pattern by
    a knapsack over the duals of the linear program, until its value is within
    ``GAP`` of a lower bound.  Its solution is rounded down; the
    few pieces left over are packed largest first.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    need = demand[sizes].astype(float)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amount = inverse @ need
    while True:
        duals = inverse.sum(0)
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(sizes[0], capacity + 1):
            fit = np.searchsorted(sizes, room, "right")
            values = best[room - sizes[:fit]] + duals[:fit]
            top = int(values.argmax())
            best[room], choice[room] = (values[top], top) if values[top] > best[room - 1] else (best[room - 1], -1)
        least = max(need @ sizes / capacity, amount.sum() / best[capacity])
        if amount.sum() <= (1 + GAP) * least:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room >= sizes[0]:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        change = inverse @ column
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        amount -= ratio[leaves] * change
        amount[leaves] = ratio[leaves]
        patterns[:, leaves] = column
        inverse[leaves] /= change[leaves]
        others = np.arange(len(sizes)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
    times = np.floor(np.maximum(amount, 0) + 1e-9).astype(np.int64)
    used = [(int(n), {int(sizes[i]): int(k) for i, k in enumerate(patterns[:, j]) if k}) for j, n in enumerate(times) if n]
    left = need.astype(np.int64) - patterns.astype(np.int64) @ times
    return used + _largest_first(dict(zip(sizes.tolist(), left.tolist(), strict=True)), capacity)


def _largest_first(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns for the pieces left over; a negative number tells places too many, which stay empty."""
    left, found = {s: n for s, n in sorted(left.items(), reverse=True) if n > 0}, []
    while left:
        room, pattern = capacity, {}
        for size in list(left):
            if n := min(left[size], room // size):
                pattern[size] = n
                room -= n * size
                left[size] -= n
                if not left[size]:
                    del left[size]
        found.append((1, pattern))
    return found


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``: a number from 0 without gaps within each class.

    A class can hold a large part of all pieces, so it is ranked in parts: a
    part's first rank is the number of pieces in the parts before it.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("class", "part").count().select(
        "class", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("class", "part").orderBy("doc_id", "start", "crc32")
    return dealt.withColumn("place", F.row_number().over(order)).join(firsts, ["class", "part"]).withColumn(
        "rank", F.col("first") + F.col("place") - 1)


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence and the place in it where each piece goes.

    Needs the columns doc_id, start, length and crc32.  Rows that repeat are
    packed as often as they occur.
    """
    spark = pieces.sparkSession
    classed = pieces.withColumn("class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
    capacity = SEQUENCE_TOKENS // CLASS_TOKENS
    demand = np.zeros(capacity + 1, np.int64)
    for row in classed.groupBy("class").count().collect():  # one row for each class
        demand[row["class"]] = row["count"]
    slots, filled, taken = [], 0, dict.fromkeys(range(capacity + 1), 0)
    for times, pattern in cutting_patterns(demand, capacity):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + times * each, each, filled))
            taken[size] += times * each
        filled += times
    places = spark.createDataFrame(slots, "class int, low long, high long, each long, sequence long")
    ranked = _ranked(classed).join(F.broadcast(places), "class").where("rank >= low and rank < high")
    at = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return ranked.withColumn("sequence_id", F.expr("sequence + (rank - low) div each")).withColumn(
        "offset", F.coalesce(F.sum("length").over(at), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per piece of a document its place in a sequence, and the CRC-32 of its ids."""
    pieces = token_pieces(documents, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("crc32"), "doc_tokens")
    return pack(stage(pieces, "pieces", batch_rows=TEXT_ROWS)).select(
        "doc_id", "start", "length", F.col("crc32").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_sequences(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the packed sequences as Parquet rows (sequence_id, ids); ids are little-endian 32-bit numbers."""
    pieces = token_pieces(documents, tokenizer_path).withColumn("crc32", F.crc32("ids"))
    placed = pack(stage(pieces, "pieces", batch_rows=TEXT_ROWS))
    placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (all, part) -> all || part.ids)").alias("ids")).write.parquet(path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences, with the tokenizer in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
