"""Find credentials in texts, and blank them out.

Each rule is a regular expression.  A trigram index over a block of documents
tells which of them can match a rule at all, and only those are searched.
Rules without mandatory trigrams, such as long hexadecimal strings, search
every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake.llm.trigrams import TrigramIndex, trigram_query


class Rule(NamedTuple):
    """``group`` of a match must have ``least`` characters; shorter matches are dropped."""

    kind: str
    pattern: re.Pattern[bytes]
    group: int = 0
    least: int = 0


#: Assignments, access keys and hexadecimal strings.
BASE_RULES = (
    Rule("assign", re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE), 2, 8),
    Rule("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    Rule("hex", re.compile(rb"[0-9a-f]{32,}")),
)
#: Credentials whose form names their issuer or their use.
FORMAT_RULES = (
    Rule("private_key", re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?")),
    Rule("github", re.compile(rb"gh[oprsu]_[A-Za-z0-9]{36,}")),
    Rule("slack", re.compile(rb"xox[abprs]-[A-Za-z0-9-]{10,}")),
    Rule("google", re.compile(rb"AIza[A-Za-z0-9_-]{35}")),
    Rule("jwt", re.compile(rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
)
RULES = BASE_RULES + FORMAT_RULES
#: Bytes of text that one index block holds, unless a single text is longer.
_BLOCK = 4 << 20

SPANS = "array<struct<kind:string,start:long,end:long>>"


def _code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Byte spans (start, rule, end) as code-point spans in order of start, then rule."""
    at, points = 0, {}
    seen = 0
    for offset in sorted({x for start, _, end in spans for x in (start, end)}):
        seen += len(text[at:offset].decode("utf-8", "replace"))
        at, points[offset] = offset, seen
    return [{"kind": RULES[rule].kind, "start": points[start], "end": points[end]} for start, rule, end in sorted(spans)]


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > _BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def secret_spans(text: Column) -> Column:
    """Every credential in a text as (kind, start, end) in code points, by start, then in the order of the rules.

    Matches of one rule do not overlap; matches of different rules may.  NULL
    and empty texts give an empty array.
    """

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        queries = [trigram_query(rule.pattern) for rule in RULES]
        index = TrigramIndex(queries)
        for batch in batches:
            found = []
            for block in _blocks([t.as_py() or b"" for t in batch]):
                index.load(block)
                spans: list[list] = [[] for _ in block]
                for number, (rule, query) in enumerate(zip(RULES, queries, strict=True)):
                    for i in index.candidates(query):
                        spans[i] += [(m.start(), number, m.end()) for m in rule.pattern.finditer(block[i])
                                     if m.end(rule.group) - m.start(rule.group) >= rule.least]
                found += [_code_points(t, s) for t, s in zip(block, spans, strict=True)]
            yield pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))

    return scan(text.cast("binary"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``[kind]``."""

    @F.arrow_udf("string")
    def blank(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, at = [], 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            out.append(None if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return blank(text, spans)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of their places, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(spans_text(_of_kinds(*kinds)), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The same documents with their secrets blanked out and ``n_chars`` brought up to date."""
    scanned = documents.withColumn("_spans", secret_spans(F.col("text")))
    hit = F.size("_spans") > 0
    clean = scanned.withColumn("_clean", redacted(F.when(hit, F.col("text")), F.when(hit, F.col("_spans"))))
    changed = {"text": F.when(hit, F.col("_clean")).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(hit, F.char_length("_clean").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumns(changed).select(*documents.columns)
