"""Encode texts with a SentencePiece BPE model, and decode them again.

A text's encoding has one property that a table can use: each of its prefixes
has exactly one last token, whatever follows.  An automaton finds all pieces
that end at a place.  The last token there is the piece that stays apart from
the last token before it when the two are encoded together.  The table is
filled from left to right, and the ids are read from it backwards.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake.session import TEXT_ROWS, stage

SPACE = "▁"
#: Words and pairs of pieces that a worker remembers.
_MEMORY = 300_000

_LETTER = re.compile(r"[^\W\d_]")
#: Below the score of every piece.
_NEVER = float("-inf")

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCodec:
    """Ids of texts, and texts of ids, for the BPE model file at ``path``.

    The model must leave texts as they are but for its marks for spaces, and
    spell unknown characters as bytes; others raise ``ValueError``.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.vocab_size())
        if any(map(model.is_unused, numbers)) or model.normalize("  ﬁ ") != SPACE * 3 + "ﬁ" + SPACE:
            raise ValueError(f"{path} changes texts or has pieces that are not used")
        names = [model.id_to_piece(i) for i in numbers]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in numbers]
        self._bytes = {int(names[i][1:-1], 16): i for i in numbers if model.is_byte(i)}
        if len(self._bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        self._ids = {names[i]: i for i in numbers if not special[i]}
        self._scores = {name: model.get_score(i) for name, i in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        for name in self._ids:
            self._automaton.add_word(name, len(name))
        self._automaton.make_automaton()
        self._words = re.compile(self._word_pattern())
        self._known: dict[str, bytes] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._steps: dict[str, tuple | None] = {}
        self._texts = ["" if model.is_control(i) else " ⁇ " if model.is_unknown(i) else names[i].replace(SPACE, " ") for i in numbers]
        self._spaced = {i for name, i in self._ids.items() if name[0] == SPACE}
        self._is_byte = np.array([model.is_byte(i) for i in numbers])
        self._byte_of = {i: bytes([value]) for value, i in self._bytes.items()}

    def _word_pattern(self) -> str:
        """Parts of a text that no piece joins: marks for spaces go with what follows, letters apart from the rest."""
        if any(SPACE in name.lstrip(SPACE) for name in self._ids):
            return "(?s).+"
        joined = {pair for name in self._ids for pair in pairwise(name.lstrip(SPACE))}
        other: set[str] = set()
        while mixed := {c for pair in joined if len(found := [c for c in pair if _LETTER.match(c) and c not in other]) == 1
                        for c in found}:
            other |= mixed
        others = re.escape("".join(sorted(other)))
        return rf"{SPACE}*(?:[^\W\d_{others}]+|(?:(?!{SPACE})[\W\d_{others}])+)|{SPACE}+"

    def _merges(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]] | None:
        """How the encoding of ``piece`` alone comes about, or None if it isn't the piece.

        For each step the score of the next merge, with the symbol at the
        left edge in the first list and that at the right edge in the second.
        """
        if piece not in self._steps:
            symbols, left, right = [*piece], [], []
            while True:
                scores = [self._scores.get(a + b, _NEVER) for a, b in pairwise(symbols)]
                best = max(scores, default=_NEVER)
                left.append((best, symbols[0]))
                right.append((best, symbols[-1]))
                if best == _NEVER:
                    break
                at = scores.index(best)
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            self._steps[piece] = (left, right) if len(symbols) == 1 else None
        return self._steps[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the pieces ``left`` and ``right`` are the encoding of both together; ``left`` may be empty.

        Both come about as they do alone, best merge first, unless a merge
        over the border between them is better at some step.  Of equal merges
        the leftmost comes first.
        """
        before, after = self._merges(left) if left else None, self._merges(right)
        if after is None or not left:
            return after is not None
        if before is None:
            return False
        ends, starts, i, j = before[1], after[0], 0, 0
        while True:
            (here, end), (there, start) = ends[i], starts[j]
            across = self._scores.get(end + start, _NEVER)
            if across > here and across >= there and across != _NEVER:
                return False
            if here == there == _NEVER:
                return True
            if here >= there:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> bytes:
        last = [1] * (len(word) + 1)  # length of the last token of each prefix; a character that ends no piece is its own
        found, apart = 0, self._apart
        for end, length in self._automaton.iter(word):
            end += 1
            if length == 1 or end == found:
                continue
            start = end - length
            pair = word[start - last[start]:start] if start else "", word[start:end]
            if (fits := apart.get(pair)) is None:
                fits = apart[pair] = self._stay_apart(*pair)
            if fits:
                last[end], found = length, end
        if len(apart) > _MEMORY:
            apart.clear()
        ids, end = [], len(word)
        while end:
            start = end - last[end]
            piece = word[start:end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._bytes[b] for b in reversed(piece.encode())]
            end = start
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without begin or end."""
        if not text:
            return np.zeros(0, np.int32)
        words, known = self._words.findall(SPACE + text.replace(" ", SPACE)), self._known
        new = set(words).difference(known)
        for word in new:
            known[word] = self._encode_word(word)
        data = b"".join(map(known.__getitem__, words))
        if len(known) > _MEMORY:  # frequent words come early, and stay
            for word in new:
                del known[word]
        return np.frombuffer(data, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD each."""
        numbers = ids.tolist()
        parts = list(map(self._texts.__getitem__, numbers))
        spelled = np.flatnonzero(self._is_byte[ids])
        for run in np.split(spelled, np.flatnonzero(np.diff(spelled) > 1) + 1) if len(spelled) else ():
            parts[run[0]] = b"".join(self._byte_of[numbers[i]] for i in run).decode(errors="each_byte")
            for i in run[1:]:
                parts[i] = ""
        first = next((i for i, part in enumerate(parts) if part), None)
        if first is not None and numbers[first] in self._spaced:
            parts[first] = parts[first][1:]
        return "".join(parts)


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    """A worker's codec, which keeps the words it has learned from task to task."""
    return PieceCodec(path)


def encode(text: Column, model_path: str) -> Column:
    """Ids of a text column as an array; NULL counts as an empty text."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model_path)
        for texts in batches:
            found = [codec.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    return ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """Texts of an array column of ids; NULL gives an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model_path)
        for rows in batches:
            numbers = rows.flatten().to_numpy()
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            yield pa.array([codec.decode(part) for part in np.split(numbers, ends[:-1])] if len(rows) else [], pa.string())

    return texts(ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and SHA-256 digests of its ids and of the text that they decode to.

    Uses the model ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.  A document
    with NULL as its text has no tokens; rows that repeat stay repeated.
    """
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", encode(F.col("text"), model_path).alias("ids"))
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model_path), 256).alias("decoded_sha256"))
    return stage(digests, "digests", batch_rows=TEXT_ROWS)
