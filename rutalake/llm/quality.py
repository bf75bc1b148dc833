"""Quality rules for documents: text statistics and n-gram perplexity.

A model of each language is counted over the documents of ordinary form; it
gives each byte a chance after the ``ORDER - 1`` bytes before it.  A document
whose perplexity lies outside its language's band is rejected: above it the
text is unlike the language, below it the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.session import TEXT_ROWS, run_folder, stage

#: Bytes in an n-gram.
ORDER = 5
#: Frequent n-grams whose chances every task knows; the chances of others come by a join.
KNOWN_GRAMS = 1 << 21

#: Fewer words than this, or a higher percentage of words in repeated windows, reject a document.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Half the width of the perplexity band, in standard deviations of a document of the same length.
#: Wide enough for a passage in another language; text that is not prose lies far beyond.
BAND = 15.0
#: Languages below this share of all text have one model together; this bounds the number of models.
LEAST_SHARE = 0.001
_WINDOW = 8
_BREAK = b"\n" * (ORDER - 1)
_PIECE = 1 << 20
_COUNTED_AT_ONCE = 1 << 25
_SPACE = b" \t\n\r\x0b\x0c"
_NOT_WORD = bytes(range(0x80, 0xC0)) + _SPACE
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_ODDS = np.random.default_rng(8).integers(1, 1 << 63, _WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)

STATISTICS = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long>"


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words which occurs more than once."""
    windows = len(words) - _WINDOW + 1
    if windows < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(windows, np.uint64)
    for i, odd in enumerate(_ODDS):
        mixed += (ids[i:i + windows] ^ (ids[i:i + windows] >> np.uint64(31))) * odd
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(windows, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + _WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def _statistics(text: bytes) -> dict:
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip(_SPACE):
            seen.add(line)
    words = text.split()
    return {
        "n_words": len(words), "word_chars": len(text.translate(None, _NOT_WORD)),
        "n_symbols": _count(text, _SYMBOLS), "n_dup_lines": repeated, "n_repeat_words": _repeated_words(words),
    }


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _is_running_text(text: bytes) -> bool:
    """At least ``LEAST_WORDS`` words, at most one symbol to ten words, one capital to four small letters."""
    n_words = len(text.split())
    return (n_words >= LEAST_WORDS and 10 * _count(text, _SYMBOLS) <= n_words
            and 4 * _count(text, _CAPITALS) <= _count(text, _SMALL))


def text_statistics(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows.

    NULL counts as empty.
    """

    @F.arrow_udf(STATISTICS)
    def count(texts: pa.Array) -> pa.Array:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return pa.array([_statistics(t.as_py() or b"") for t in texts], pa.struct({n: pa.int64() for n in names}))

    return count(text.cast("binary"))


def _codes(text: bytes) -> np.ndarray:
    """The text's n-grams as numbers, one for each byte after the first ``ORDER - 1``."""
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    size = max(0, len(data) - ORDER + 1)
    codes = data[:size]
    for i in range(1, ORDER):
        codes = codes << 8 | data[i:i + size]
    return codes


def _counted(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of the texts, each between line breaks, and their numbers."""
    joined = _BREAK.join([b"", *texts, b""])
    parts = [np.unique(_codes(joined[i:i + _PIECE + ORDER - 1]), return_counts=True)
             for i in range(0, len(joined) - ORDER + 1, _PIECE)]
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def ngram_counts(documents: DataFrame) -> DataFrame:
    """Rows (lang, gram, n, seen): how often each n-gram occurs in a language's running texts, and in all its texts."""

    def rows(texts: dict[tuple[str, bool], list[bytes]]) -> Iterator[pa.RecordBatch]:
        for (lang, running), some in texts.items():
            keys, seen = _counted(some)
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(keys)), "gram": keys, "n": seen * running, "seen": seen})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = {}, 0
        for batch in batches:
            for lang, value in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                text = value.as_py()
                texts.setdefault((lang, _is_running_text(text)), []).append(text)
                size += len(text)
                if size >= _COUNTED_AT_ONCE:
                    yield from rows(texts)
                    texts, size = {}, 0
        yield from rows(texts)

    texts = documents.where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, gram long, n long, seen long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _suffix(gram: str, size: int) -> Column:
    return F.col(gram).bitwiseAND((1 << 8 * size) - 1)


def _shorter_counts(counts: DataFrame) -> DataFrame:
    """Rows (model, size, gram, n) for all shorter n-grams: how many different bytes come before each."""
    suffixes = F.array(*(F.struct(F.lit(size).alias("size"), _suffix("gram", size).alias("shorter"), _suffix("gram", size + 1).alias("longer"))
                         for size in range(1, ORDER)))
    return counts.select("model", "n", F.inline(suffixes)).groupBy("model", "size", "shorter", "longer").agg(
        F.max("n").alias("n")).groupBy("model", "size", F.col("shorter").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """What modified Kneser-Ney smoothing takes off the counts 1, 2 and 3 or more, for each model and size."""
    n1, n2, n3, n4 = (F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    off = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return counts.groupBy("model", "size").agg(F.array(F.lit(0.0), *(
        F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), d)) for k, d in enumerate(off, 1))).alias("discounts"))


def ngram_probabilities(counts: DataFrame, folder: str) -> DataFrame:
    """Rows (model, gram, seen, log_p) from rows (model, gram, n, seen): log10 of the last byte's chance after the others.

    The models are interpolated modified Kneser-Ney models.  An n-gram with
    ``n`` = 0 gets the chance that shorter ones leave to it.  Every model needs
    one count at least.
    """
    sizes = stage(_shorter_counts(counts).withColumn("seen", F.lit(0).cast("long")).unionByName(
        counts.withColumn("size", F.lit(ORDER))), "sizes", folder)
    context = Window.partitionBy("model", "size", F.shiftright("gram", 8))  # at most 256 rows
    off, total = F.get("discounts", F.least(F.col("n"), F.lit(3)).cast("int")), F.sum("n").over(context)
    terms = stage(sizes.join(F.broadcast(_discounts(sizes)), ["model", "size"]).withColumn("off", off).select(
        "model", "size", "gram", "seen", F.when(total > 0, (F.col("n") - F.col("off")) / total).otherwise(0.0).alias("own"),
        F.when(total > 0, F.sum("off").over(context) / total).otherwise(1.0).alias("left")), "terms", folder)
    chances = terms.where("size = 1").withColumn("p", F.col("own") + F.col("left") / 256)
    for size in range(2, ORDER + 1):
        shorter = chances.select("model", F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
        chances = terms.where(F.col("size") == size).withColumn("suffix", _suffix("gram", size - 1)).join(
            shorter, ["model", "suffix"]).withColumn("p", F.col("own") + F.col("left") * F.col("shorter"))
    return chances.select("model", "gram", "seen", F.log10("p").cast("float").alias("log_p"))


class NgramModel:
    """Sorted n-grams of one language with the logarithms of their chances."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], logs[order]

    def score(self, text: bytes) -> tuple[float, np.ndarray]:
        """log10 of the text's probability as far as its n-grams are known here, and the other n-grams."""
        text, total, others = _BREAK + text, 0.0, []
        for start in range(0, len(text) - ORDER + 1, _PIECE):
            codes = np.sort(_codes(text[start:start + _PIECE + ORDER - 1]))
            place = np.minimum(np.searchsorted(self.keys, codes), len(self.keys) - 1)
            known = self.keys[place] == codes
            total += float(self.logs[place[known]].sum(dtype=np.float64))
            others.append(codes[~known])
        return total, np.concatenate(others) if others else np.zeros(0, np.int64)


def _model_of(names: list[str]) -> Column:
    return F.when(F.col("lang").isin(names), F.col("lang")).otherwise("")


def fit_models(documents: DataFrame, folder: str) -> tuple[list[str], DataFrame]:
    """The models' names, and the rows of ``ngram_probabilities`` of all models.

    A model has the name of its language.  Languages with a small share of the
    running text have the model ``""`` together.
    """
    counts = stage(ngram_counts(documents), "counts", folder, batch_rows=TEXT_ROWS)
    totals = {row.lang: row.total for row in counts.groupBy("lang").agg(F.sum("n").alias("total")).where("total > 0").collect()}
    least = LEAST_SHARE * sum(totals.values())
    names = sorted({lang if total >= least else "" for lang, total in totals.items()})
    merged = counts.groupBy(_model_of(names).alias("model"), "gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    return names, stage(ngram_probabilities(merged.where(F.col("model").isin(names)), folder), "chances", folder)


def _frequent(names: list[str], chances: DataFrame) -> tuple[dict[str, NgramModel], bool]:
    """The models with their most frequent n-grams, about ``KNOWN_GRAMS`` in all, and whether those are all n-grams."""
    n_grams = chances.count()
    if n_grams > KNOWN_GRAMS:
        least = chances.agg(F.percentile_approx("seen", 1 - KNOWN_GRAMS / n_grams, 10_000)).first()[0]
        chances = chances.where(F.col("seen") > least)
    rows = chances.select("model", "gram", "log_p").toArrow()
    models = {}
    for name in names:
        own = rows.filter(pc.field("model") == name)
        if len(own):
            models[name] = NgramModel(own["gram"].to_numpy(), own["log_p"].to_numpy())
    return models, n_grams <= KNOWN_GRAMS


def _log_probability(text: Column, model: Column, models: dict[str, NgramModel]) -> Column:
    """log10 of a text's probability by the n-grams in ``models``, and the text's other n-grams."""
    nothing = NgramModel(np.full(1, -1), np.zeros(1, np.float32))

    @F.arrow_udf("struct<log_p:double,others:array<long>>")
    def score(texts: pa.Array, names: pa.Array) -> pa.Array:
        found = [models.get(name, nothing).score(t.as_py() or b"") for name, t in zip(names.to_pylist(), texts, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([log_p for log_p, _ in found], pa.float64()), pa.array([others for _, others in found], pa.list_(pa.int64()))],
            ["log_p", "others"])

    return score(text.cast("binary"), model)


def _bands(scored: DataFrame) -> DataFrame:
    """Per model the median surprise of a byte, and its variance as ``spread + noise / length``.

    Both parts come from one regression over all documents near the median
    that pass the base rules, so short texts get a wider band.
    """
    good = scored.where(~F.col("_failed") & F.col("_surprise").isNotNull())
    middle = good.groupBy("_model").agg(F.percentile_approx("_surprise", 0.5, 1000).alias("_middle"))
    off = good.join(F.broadcast(middle), "_model").withColumn("_off", F.abs(F.col("_surprise") - F.col("_middle")))
    square, per_byte = F.col("_off") * F.col("_off"), 1 / F.col("_length")
    return off.where(F.col("_off") <= 0.2 * F.col("_middle")).groupBy("_model", "_middle").agg(
        F.greatest(F.lit(0.0), F.regr_intercept(square, per_byte)).alias("_spread"),
        F.greatest(F.lit(0.0), F.regr_slope(square, per_byte)).alias("_noise"))


def judge(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every document with its statistics ``_found``, and the verdicts ``_failed`` and ``_kept``.

    ``_failed`` tells that a base rule rejects the document.  ``_kept`` is
    false then, and also if its perplexity lies outside its language's band.
    Where a language has no model or no band, the base rules alone decide.
    """
    folder = run_folder(documents.sparkSession, "quality")
    names, chances = fit_models(documents, folder)
    models, complete = _frequent(names, chances)
    n_words, repeated = F.col("_found.n_words"), F.col("_found.n_repeat_words")
    scored = stage(documents.select(
        *columns, _model_of(names).alias("_model"), F.monotonically_increasing_id().alias("_row"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("_length"),
        text_statistics(F.col("text")).alias("_found"), _log_probability(F.col("text"), _model_of(names), models).alias("_score"),
    ), "scored", folder, batch_rows=TEXT_ROWS)
    log_p = F.col("_score.log_p")
    if not complete:
        others = scored.select("_row", F.col("_model").alias("model"), F.explode("_score.others").alias("gram"))
        rest = others.join(chances, ["model", "gram"]).groupBy("_row").agg(F.sum("log_p").alias("_rest"))
        scored = scored.join(stage(rest, "rest", folder), "_row", "left")
        log_p += F.coalesce("_rest", F.lit(0.0))
    scored = scored.withColumns({
        "_surprise": F.when(F.col("_model").isin(names), -log_p / F.col("_length")),
        "_failed": (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words),
    })
    width = BAND * F.sqrt(F.col("_spread") + F.col("_noise") / F.col("_length"))
    inside = F.coalesce(F.abs(F.col("_surprise") - F.col("_middle")) <= width, F.lit(True))
    return scored.join(F.broadcast(_bands(scored)), "_model", "left").withColumn("_kept", ~F.col("_failed") & inside)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(documents, "doc_id").select(
        "doc_id", "_found.*", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def without_rejected(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns as they are."""
    return judge(documents, *documents.columns).where("_kept").select(*documents.columns)
