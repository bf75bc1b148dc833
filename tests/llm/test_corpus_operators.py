"""Corpus operators against brute force on small rows, with NULL, empty, repeated and very long ones."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rutalake.llm import classifier, mixing, packing, pages, personal_data, quality, scoring, secrets, simhash, topk
from rutalake.llm.gated_model import SIZE, WORDS, GatedModel, first_weights
from rutalake.llm.trigrams import trigram_query

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, count string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents; the columns ``node`` and ``count`` clash with names that operators use inside."""
    draw = random.Random(3)
    words = [f"w{draw.randrange(10**6):x}o" for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(20, 400))) for _ in range(60)]
    texts += [None, "", " \n\t", "one two", texts[0], texts[0] + " tail", "x" * 200_000, " ".join(texts[:40])]
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 5 else None, len(t or ""), "n", "c") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "no id", "en", "s1", 5, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.mark.parametrize(("max_bits", "segments"), [(2, 2), (2, 1), (2, 3), (2, 5), (0, 2), (1, 2), (3, 2), (4, 2)])
def test_near_fingerprints_are_linked_whatever_the_segments(spark, max_bits, segments):
    draw = random.Random(1)
    prints = {0}
    for _ in range(30):
        base = draw.getrandbits(64)
        prints |= {base, base ^ 1 << 63, base ^ 3, base ^ 1 << 5 ^ 1 << 40, base ^ 7 << 20, base ^ 1 << 8 ^ 1 << 30 ^ 1 << 50 ^ 1 << 60}
    values = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = {i: i for i in values}

    def top(i):
        return i if root[i] == i else top(root[i])

    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits, segments).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in links)
    for a, b in links:
        root[top(a)] = top(b)
    for a in values:
        for b in values:
            assert ((a ^ b) & (2**64 - 1)).bit_count() > max_bits or top(a) == top(b)


def test_groups_have_the_smallest_id_that_can_be_reached(spark):
    rows = [(9, 0), (7, 3), (5, 15), (4, 0), (3, 1 << 40), (8, 7 << 40), (2, -1), (2, -1)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fp long")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (2, 2), (3, 3), (4, 3), (5, 3), (7, 3), (8, 3), (9, 3)]


def test_fingerprints_are_majorities_of_shingle_hashes(spark):
    """The rule in plain words: a bit is set if more than half of all shingles' hashes have it."""
    texts = ["a B c d", "one Two", "\u00c9t\u00e9 \u00a0x y z", "w " * 100, "a b c a b c a b c", None, " \n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, row in zip(texts, rows.select(simhash.fingerprint(F.col("text"))).collect(), strict=True):
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert row[0] & (2**64 - 1) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_columns_and_survive_odd_rows(spark, documents, stage):
    name, function = stage
    kept = function(spark, documents, "")
    assert kept.columns == documents.columns
    assert kept.count() > 0
    assert function(spark, documents.limit(0), "").count() == 0


def test_one_of_each_group_stays(documents):
    ids = [r.doc_id for r in simhash.keep_one_per_group(documents).select("doc_id").collect()]
    assert 0 in ids and 64 not in ids and len([i for i in ids if i == 5]) == 1


def test_texts_without_id_or_with_a_shared_one_stay(spark):
    """Each text is made up of words of its own, so none is a near copy of another."""
    def text(i):
        return " ".join(f"w{i}x{j}" for j in range(30))

    rows = [(None, text(i), "s") for i in range(5)] + [(7, text(i), "s") for i in range(5, 8)] + [(8, text(8), "s"), (None, text(8), "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_one_per_group(documents)
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == sorted((text(i), 0 if i < 5 else 7 if i < 8 else 8) for i in range(9))
    assert sorted(r.text for r in mixing.mixed(kept).collect()) == sorted(map(text, range(9)))


def test_pieces_hold_every_token_once(documents):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    odd = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(odd, TOKENIZER).orderBy("doc_id", "start").collect()
    for doc in odd.collect():
        ids, at = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.END_TOKEN], 0
        for piece in (r for r in rows if r.doc_id == doc.doc_id):
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += piece.length
        assert at == len(ids)
    ends = {}
    for piece in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS


def test_patterns_place_every_piece():
    demand = np.random.default_rng(2).integers(0, 90, 65)
    demand[0] = 0
    used = packing.cutting_patterns(demand, 64)
    placed = np.zeros(65, int)
    for times, pattern in used:
        assert sum(size * n for size, n in pattern.items()) <= 64
        for size, n in pattern.items():
            placed[size] += times * n
    assert (placed >= demand).all()
    rooms = []
    for size in np.repeat(np.arange(65), demand)[::-1]:  # first fit, largest first
        fits = next((i for i, room in enumerate(rooms) if room >= size), None)
        if fits is None:
            rooms.append(64 - size)
        else:
            rooms[fits] -= size
    assert sum(times for times, _ in used) <= 1.01 * len(rooms)


def test_secrets_in_odd_places(spark):
    # Made-up credentials.
    token = "gh" + "p_" + "a1B2" * 9
    texts = [f"é𝒳 PASSWORD = 'hunter2hunter2' {token}", "token=short", "AKIA" + "A7" * 8 + " " + "0f" * 16, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = [r[0] for r in rows.orderBy("doc_id").select(secrets.spans_text(secrets.secret_spans(F.col("text")))).collect()]
    assert spans == ["assign:3:29,github:31:71", "", "access:0:20,hex:21:53", "", ""]
    clean = [r.text for r in secrets.without_secrets(rows).orderBy("doc_id").collect()]
    assert clean[0] == "é𝒳 [assign]' [github]" and clean[3] is None


def test_trigram_queries_never_miss():
    assert trigram_query(re.compile(rb"[0-9a-f]{32,}")) == []
    assert {b"aki", b"kia"} in trigram_query(re.compile(rb"AKIA[A-Z0-9]+"))[0]


def test_personal_data_in_odd_rows(spark):
    # Made-up addresses and numbers.
    texts = ["é𝒳 a@b.com.c@d.org 1.2.3.4.5 300.1.1.1", "+49 (030) 1234-567 or 4111 1111 1111 1111", None, "", "9" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.certain or []] for r in personal_data.personal_data(rows).collect()}
    assert found == {0: [("email", 3, 12), ("ip", 19, 26)], 1: [("card", 22, 41), ("phone", 0, 18)], 2: [], 3: [], 4: []}


def test_network_learns_which_word_follows():
    draw = np.random.default_rng(0)
    texts = [np.tile(draw.permutation(8), 40).astype(np.int32) for _ in range(300)]
    model = GatedModel(first_weights(np.full(8, 1000.0), 0))
    before = model.score(texts[:50]).sum()
    for _ in range(12):
        model.train(texts[50:])
    assert model.flat.shape == (SIZE,) and model.score(texts[:50]).sum() > before
    assert model.score([np.array([WORDS], np.int32)])[0] < 0


def test_scores_of_odd_documents(documents):
    rows = {r.doc_id: r for r in scoring.score_documents(documents).collect()}
    assert rows[60].n_tokens == rows[61].n_tokens == 1 and rows[63].n_tokens == 3
    assert all(r.base_score < 0 and r.score < 0 for r in rows.values())


@pytest.mark.parametrize("blocks", [(4096, 8192), (2, 20), (1, 90)])
def test_nearest_vectors_with_ties_and_gaps(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", blocks[1])
    draw = random.Random(4)
    rows = [(i, [draw.choice([-0.5, 0.25, 1.0]) for _ in range(6)]) for i in range(120)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (250, [9.0] * 6)]
    whole = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", topk.whole_components(F.col("embedding")).alias("vector"))
    found = {tuple(r) for r in topk.nearest(whole, whole.where("vec_id % 50 = 0")).collect()}
    valid, expected = [r for r in rows if r[0] not in (200, 201, 202)], set()
    for q, a in valid:
        if q % 50 == 0:
            scores = sorted((-int(sum(int(256 * x) * int(256 * y) for x, y in zip(a, b, strict=True))), v) for v, b in valid if v != q)
            expected |= {(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:5], 1)}
    assert found == expected


def test_few_vectors_are_scored_completely():
    random = np.random.default_rng(8)
    vectors = np.floor(256 * random.normal(0, 0.125, (5000, 64)))
    tables = [pa.table({name: range(len(rows)), "vector": list(rows), "cutoff": np.full(len(rows), -np.inf)})
              for name, rows in (("query_id", vectors[:20]), ("vec_id", vectors))]
    first = topk._best(*tables, topk._heads).to_pandas()
    cutoffs = first.groupby("query_id").score.min().to_numpy(float)
    scored = []

    def choose(parts, cutoff):
        scored.append(topk._sufficient(parts, cutoff))
        return scored[-1]

    found = topk._best(tables[0].set_column(2, "cutoff", pa.array(cutoffs)), tables[1], choose).to_pandas()
    scores = vectors[:20] @ vectors.T
    scores[np.arange(20), np.arange(20)] = -np.inf
    assert (found.score.to_numpy().reshape(20, 5) == -np.sort(-scores, 1)[:, :5]).all()
    assert np.concatenate(scored).mean() < 0.2


def test_site_template_goes_and_article_stays(spark):
    page = "<body><div>Welcome to our site<p>since 1999</p></div><p>Story {0} &amp; more</p><div><p>by author {0}</p></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)]
    rows += [(90, None, None), (91, "", ""), (92, "http://b.example", "<nav>menu</nav><article><h1>A</h1><p>b<br>c<aside>x</aside></article>foot")]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 & more\nby author 3"
    assert (found[90], found[91], found[92]) == ("", "", "A\nb c")


def test_parts_that_recur_by_chance_stay_on_a_large_site(spark):
    page = "<body><div>Welcome</div><p>Story {}</p>{}</body>"
    rows = [(i, "http://a.example", page.format(i, "<ul><li>yes<li>no</ul>" if i < 11 else "")) for i in range(1500)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id in (3, 900)")
    assert {r.page_id: r.text for r in found.collect()} == {3: "Story 3\nyes\nno", 900: "Story 900"}


@pytest.mark.parametrize("html, text", [
    ('<article><h2 id="search">Search</h2><section id="social-impact"><p>a</p></section><div id="share-capital">b</div></article>', "Search\na\nb"),
    ('<div class="content sidebar-right"><article>a</article></div>', "a"),
    ('<div class="comments-open"><p>a</p></div>', "a"),
    ('<div class="social"><article>a</article></div>', "a"),
    ('<form><div class="sidebar"><main><p>a</p></main></div></form>', "a"),
    ('<main>a</main><div class="related"><article>b</article><article>c</article></div>', "a"),
    ('<article>a<div class="related-posts"><article>b</article></div></article><div class="ad">c</div>', "a"),
])
def test_marks_drop_boilerplate_but_no_article(spark, html, text):
    rows = spark.createDataFrame([(1, "http://a.example", html)], "page_id long, url string, html string")
    assert pages.extract_text(rows).first().text == text


@pytest.mark.parametrize("html, text", [
    ("<p>a</p><![foo[x]]><p>b</p>", "a\nb"), ("<p>a</p><![ x", "a"), ("<!doctype html><p>a", "a"), ("<![CDATA[x]]><p>a<!-- > --></p>", "a"),
    ("<p>a<!b>c", "ac"), ("<p>a<!", "a"), ("<p>a<!--", "a"), ("<p>a<?x?>b", "ab"), ("<p>a<!ENTITY % x [ >b", "ab"),
])
def test_broken_markup_stops_nothing(spark, html, text):
    rows = spark.createDataFrame([(1, "http://a.example", html)], "page_id long, url string, html string")
    assert pages.extract_text(rows).first().text == text


def test_text_statistics(spark):
    text = "a b c d e f g h i\na b c d e f g h i\n\n\n# x"
    row = spark.createDataFrame([(text,)], "text string").select(quality.text_statistics(F.col("text")).alias("s")).first().s
    assert tuple(row) == (20, 20, 1, 1, 18)


def _plain_chances(texts, size):
    """The chance of a byte after up to ``size - 1`` others, by an interpolated modified Kneser-Ney model of the texts."""
    pad = b"\n" * (size - 1)
    joined = pad.join([b"", *texts, b""])
    counts = {size: Counter(joined[i:i + size] for i in range(len(joined) - size + 1))}
    for n in range(size - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    off, after = {}, {}
    for n, found in counts.items():
        n1, n2, n3, n4 = (max(1, sum(c == k for c in found.values())) for k in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        off[n] = [min(max(d, 0.1), k - 0.1) for k, d in enumerate((1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3), 1)]
        for gram, c in found.items():
            total, left = after.get((n, gram[:-1]), (0, 0.0))
            after[n, gram[:-1]] = total + c, left + off[n][min(c, 3) - 1]

    def chance(gram):
        if not gram:
            return 1 / 256
        total, left = after.get((len(gram), gram[:-1]), (0, 0.0))
        c = counts[len(gram)][gram]
        return (c - (off[len(gram)][min(c, 3) - 1] if c else 0) + left * chance(gram[1:])) / total if total else chance(gram[1:])

    return chance


@pytest.mark.parametrize("known", [1 << 22, 300])
def test_surprise_equals_a_plain_model_whatever_the_tasks_know(spark, documents, monkeypatch, known):
    monkeypatch.setattr(quality, "KNOWN_GRAMS", known)
    rows = documents.where("length(text) < 3000 or text is null").withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text")))
    texts = {}
    for r in rows.collect():
        texts.setdefault(r.lang or "", []).append((r.text or "").encode())
    chances = {lang: _plain_chances([t for t in some if quality._is_running_text(t)], quality.ORDER) for lang, some in texts.items()}
    found = quality.judge(rows, "text", "lang").select("text", "lang", "_surprise").collect()
    assert len(found) == rows.count()
    for r in found:
        text = b"\n" * (quality.ORDER - 1) + (r.text or "").encode()
        grams = (text[i:i + quality.ORDER] for i in range(len(text) - quality.ORDER + 1))
        expected = -sum(math.log10(chances[r.lang or ""](gram)) for gram in grams) / (len((r.text or "").encode()) + 1)
        assert r._surprise == pytest.approx(expected, rel=1e-4)


def test_text_of_familiar_syllables_but_unknown_words_is_rejected(spark):
    """Made-up words; the odd text continues every two letters as the others do, and holds none of their words."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcd", k=7)) for _ in range(12)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(100, 500))) for _ in range(150)]
    following = {}
    for a, b, c in zip(texts[0], texts[0][1:], texts[0][2:], strict=False):
        following.setdefault(a + b, []).append(c)
    odd = texts[0][:2]
    while len(odd) < 2400:
        odd += draw.choice(following[odd[-2:]])
    rows = [(i, t, "en") for i, t in enumerate([*texts, odd])]
    kept = quality.without_rejected(spark.createDataFrame(rows, "doc_id long, text string, lang string")).select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(range(150))


def test_rules_learn_and_without_labels_stay_neutral(spark, documents):
    shouting = documents.where("length(text) > 50").select((F.col("doc_id") + 1000).alias("doc_id"), F.upper("text").alias("text"))
    both = documents.where("doc_id < 60").select("doc_id", "text").unionByName(shouting)
    labels = both.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    scores = classifier.quality_scores(both, labels).where("held_out and doc_id is not null").collect()
    assert all((r.score >= 0.3) == (r.doc_id < 1000) == bool(r.predicted) for r in scores)
    assert classifier.quality_scores(both, labels.limit(0)).where("score <> 0.5").isEmpty()


def test_mix_comes_near_its_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 == 0, F.lit("small")).alias("source"),
        (F.col("id") % 97).alias("size"))
    mixed = mixing.copies(rows)
    assert mixed.count() == 6000 and mixed.where("copies > 3").isEmpty()
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target + 97
    again = mixing.copies(rows.repartition(5))
    assert mixed.exceptAll(again).isEmpty()


def test_trees_add_cards_of_other_lengths_but_no_wrong_numbers(spark):
    """Card numbers made up for the test: the strict pattern knows 16 digits and more, the trees learn the check digit."""
    def card(i, length, off=0):
        body = str(4 * 10 ** (length - 2) + i * 7919 * 104729 % 10 ** (length - 2))
        total = sum(sum(divmod(2 * int(d), 10)) if place % 2 == 0 else int(d) for place, d in enumerate(reversed(body)))
        return body + str((-total + off) % 10)

    rows = [(i, f"order {'abc'[i % 3]} was paid with {card(i, 16, i % 2)} today") for i in range(600)]
    rows += [(1000 + i, f"order {'abc'[i % 3]} was paid with {card(i, 15, i % 2)} today") for i in range(20)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "certain", "spans").collect()
    assert {r.doc_id: (len(r.certain or []), len(r.spans or [])) for r in found} == {i: (1, 1) if i % 2 == 0 and i < 1000 else (0, 1) if i % 2 == 0 else (0, 0) for i, _ in rows}


def test_trees_add_forms_that_the_strict_patterns_lack(spark):
    """Numbers and addresses made up for the test; dates and order numbers stay out."""
    sure = ["ring +1 (212) 555-{:04} now", "from 10.20.30.{:.0f} now", "to ana{}@mail.example now"]
    rows = [(i, sure[i % 3].format(i % 250)) for i in range(900)]
    rows += [(1000 + i, f"on 2024-{i % 12 + 1:02}-{i % 28 + 1:02} order {70_000_000 + i} came") for i in range(300)]
    added = ["ring (212) 555-0100 now", "from 2001:0db8:0000:0000:0000:ff00:0042:8329 now", "to почта@пример.испытание now"]
    rows += [(2000 + i, text) for i, text in enumerate(added)]
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans or []] for r in personal_data.personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()}
    assert [found.pop(2000 + i) for i in range(3)] == [[("phone", 5)], [("ip", 5)], [("email", 3)]]
    assert not any(found.values())
