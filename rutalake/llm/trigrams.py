"""Boolean trigram queries for regular expressions, and a trigram index over blocks of texts.

Both work on bytes with A-Z in lower case, so a query holds for either case.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np

#: Alternatives that a run of literals may spread to before it is cut.
_MOST_STRINGS = 64

#: All of the clauses must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[list[frozenset[bytes]]]


def _strings(tree) -> set[bytes] | None:
    """The lower-case texts that a parsed expression can match, or None if they are too many to list."""
    found = {b""}
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL" and value < 128:
            some = {bytes([value]).lower()}
        elif name == "IN":
            some = _characters(value)
        elif name == "SUBPATTERN":
            some = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(part) for part in value[1]]
            some = None if None in parts else set().union(*parts)
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[1] == 1:
            inner = _strings(value[2])
            some = inner if value[0] or inner is None else inner | {b""}
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            some = {b""}
        else:
            return None
        if some is None or len(found) * len(some) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, some)}
    return found


def _characters(members) -> set[bytes] | None:
    found = set()
    for kind, value in members:
        low, high = value if str(kind) == "RANGE" else (value, value)
        if str(kind) not in ("LITERAL", "RANGE") or high >= 128:
            return None
        found |= {bytes([c]).lower() for c in range(low, high + 1)}
    return found


def _clause(strings: set[bytes]) -> Query:
    wanted = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in wanted:
        return []
    return [[w for w in wanted if not any(other < w for other in wanted)]]


def _clauses(tree) -> Query:
    """What every match must hold, from the longest runs of listable parts."""
    query, run = [], {b""}
    for item in tree:
        some = _strings([item])
        if some is not None and len(run) * len(some) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, some)}
            continue
        query += _clause(run)
        run = some or {b""}
        if some is None and str(item[0]) == "SUBPATTERN":
            query += _clauses(item[1][3])
        elif some is None and str(item[0]) in ("MAX_REPEAT", "MIN_REPEAT") and item[1][0]:
            query += _clauses(item[1][2])
    return query + _clause(run)


def trigram_query(pattern: re.Pattern[bytes]) -> Query:
    """Trigrams that every match of ``pattern`` contains; empty if none are mandatory."""
    return _clauses(re._parser.parse(pattern.pattern, pattern.flags))


class TrigramIndex:
    """Postings of the trigrams that a set of queries asks for, over one block of texts at a time."""

    def __init__(self, queries: list[Query]):
        wanted = sorted({t for query in queries for clause in query for option in clause for t in option})
        self._row = {t: i + 1 for i, t in enumerate(wanted)}
        self._slot = np.zeros(1 << 24, np.uint16)
        for trigram, row in self._row.items():
            self._slot[int.from_bytes(trigram, "big")] = row

    def load(self, texts: list[bytes]) -> None:
        """Replace the postings by those of ``texts``."""
        self._texts = len(texts)
        self._postings = np.zeros((len(self._row) + 1, len(texts)), bool)
        data = np.frombuffer(b"\0".join(texts).lower() + b"\0\0", np.uint8)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        for begin in range(0, len(data) - 2, 1 << 20):
            part = data[begin:begin + (1 << 20) + 2].astype(np.uint32)
            slots = self._slot[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(slots)
            self._postings[slots[at], np.searchsorted(starts, at + begin, "right") - 1] = True

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that may match: all of them if nothing is mandatory."""
        found = np.ones(self._texts, bool)
        for clause in query:
            options = [self._postings[[self._row[t] for t in option]].all(0) for option in clause]
            found &= np.logical_or.reduce(options)
        return np.flatnonzero(found)
