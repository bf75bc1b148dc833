"""Near-equal customer names against the edit distance of all pairs."""

from __future__ import annotations

import random
import unicodedata

from rutalake.operators.customers import near_equal_names


def plain(name):
    text = unicodedata.normalize("NFD", (name or "").lower())
    return "".join(c for c in text if unicodedata.category(c)[0] in "LN")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_is_found(spark):
    draw = random.Random(4)
    rows = [(f"C{i:03}", "".join(draw.choices("abÁn. ", k=draw.randrange(1, 6)))) for i in range(90)]
    rows += [("D1", "Café Ñandú, S.L."), ("D2", "CAFE ÑANDU SL"), ("D3", "cafe nandus l2"), ("D4", "Cafe Nandu S"), ("D1", "other"), ("D5", "othe"),
             ("D6", None), ("D7", "--"), (None, "other"), ("D8", "long " * 80), ("D9", "long " * 79 + "lon")]
    names = {}
    for code, name in rows:
        if code and plain(name):
            names.setdefault(code, set()).add(plain(name))
    expected = {(a, b, d) for a in names for b in names if a < b and (d := min(distance(x, y) for x in names[a] for y in names[b])) <= 1}
    found = near_equal_names(spark.createDataFrame(rows, "id_cliente string, nombre string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert ("D1", "D2", 0) in expected and ("D1", "D5", 1) in expected and ("D8", "D9", 1) in expected
