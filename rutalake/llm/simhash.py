"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles.  Near copies differ in few
bits.  Fingerprints at most ``max_bits`` apart are found by multi-index
hashing and joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.operators.components import connected_components
from rutalake.session import TEXT_ROWS, run_folder, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Parts of a fingerprint that have a table each.
SEGMENTS = 2
#: Shingles that vote at once; bounds the memory of one very long text.
_VOTES = 1 << 14


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total, votes = len(words) - size + 1, np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    for start in range(0, total, _VOTES):
        part = np.fromiter(hashes, np.uint64, min(_VOTES, total - start))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text column, as a signed long.

    Words are split at ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle counts as one shingle; a text without words,
    or NULL, gives 0.
    """

    @F.arrow_udf("long")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return vote(text.cast("binary"))


def _near_values(bits: range, radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of the given bits, as signed numbers."""
    masks = [sum(1 << b for b in flipped) for flips in range(radius + 1) for flipped in combinations(bits, flips)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _whole(bits: range) -> int:
    """Mask of all the given bits, as a signed number."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def with_matches(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """The fingerprints that the segment tables find another one for, at most ``max_bits`` apart or by chance.

    Every segment has a table of its values.  Each fingerprint looks up the
    values near its own.  The radii of all segments are chosen so that two
    fingerprints ``max_bits`` apart are near enough in one segment at least.
    Where an odd number of bits is flipped, one of two fingerprints has an
    even number of bits in the segment, and only that one looks.
    """
    parts = []
    for number in range(segments):
        bits = range(64 * number // segments, 64 * (number + 1) // segments)
        # Together the radii are max_bits + 1 - segments; below 0 a segment isn't needed.
        radius = (max_bits + segments - number) // segments - 1
        if radius < 0:
            continue
        window = F.lit(_whole(bits))
        masks = _near_values(bits, radius)
        fewer = [m for m in masks if (m & (1 << 64) - 1).bit_count() % 2 == 0]
        even = F.bit_count(F.col("fp").bitwiseAND(window)) % 2 == 0
        near = F.explode(F.when(even, F.array(*map(F.lit, masks))).otherwise(F.array(*map(F.lit, fewer))))
        parts.append(fingerprints.select("fp", near.alias("mask")).select(
            F.lit(number).alias("segment"), F.col("fp").bitwiseAND(window).bitwiseXOR(F.col("mask")).alias("value"), "fp"))
    entries = reduce(DataFrame.unionAll, parts)
    entry = Window.partitionBy("segment", "value")
    return entries.withColumns({"least": F.min("fp").over(entry), "most": F.max("fp").over(entry)}).where(
        "least <> most").select("fp").distinct()


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) that tie all distinct fingerprints at most ``max_bits`` apart into one component.

    ``fingerprints`` has one long column ``fp`` without repeats.  The segment
    tables leave only those with a possible match.  In a large group of near
    copies thousands of them share a segment, and comparing all of these
    would grow with the square of the group.  So they are split by all
    bits: two fingerprints ``max_bits`` apart share a value half-way between
    them, and no such value has more members than a ball has values.  Each
    member is tied to the smallest of the other side, and the complete
    distance is verified.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4: the number of near values grows steeply")
    found = stage(with_matches(fingerprints, max_bits, segments), "matched")
    outer, inner = (_near_values(range(64), radius) for radius in ((max_bits + 1) // 2, max_bits // 2))

    def entries(masks: list[int], side: str) -> DataFrame:
        return found.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
            F.col("fp").bitwiseXOR(F.col("mask")).alias("entry"), "fp", F.lit(side).alias("side"))

    table = entries(outer, "outer").unionByName(entries(inner, "inner"))
    entry = Window.partitionBy("entry")
    least = {side: F.min(F.when(F.col("side") == side, F.col("fp"))).over(entry) for side in ("outer", "inner")}
    return table.withColumns({"outer": least["outer"], "inner": least["inner"]}).select(
        F.col("fp").alias("a"), F.when(F.col("side") == "outer", F.col("inner")).otherwise(F.col("outer")).alias("b")).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicate_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, fp, component_id) for rows (doc_id, fp).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits, the document's own included.  Rows
    that repeat stay repeated; an empty table gives an empty result.
    """
    folder = run_folder(fingerprints.sparkSession, "simhash")
    documents = stage(fingerprints.select("doc_id", "fp"), "documents", folder, TEXT_ROWS)
    firsts = stage(documents.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "firsts", folder)
    links = near_links(firsts.select("fp"), max_bits)
    by_id = links.join(firsts.select(F.col("fp").alias("a"), F.col("first_id").alias("id_a")), "a").join(
        firsts.select(F.col("fp").alias("b"), F.col("first_id").alias("id_b")), "b")
    components = connected_components(by_id.select("id_a", "id_b"))
    of_print = firsts.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id"))
    return documents.join(of_print, "fp").select("doc_id", "fp", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    prints = documents.select("doc_id", fingerprint(F.col("text")).alias("fp"))
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    All columns are kept as they are.  Groups go by the texts alone, so
    different texts that share a doc_id, or have none, all stay.  NULL counts
    as the largest doc_id, and of rows with equal ids any one may stay.
    """
    folder = run_folder(documents.sparkSession, "one-per-group")
    numbered = stage(documents.withColumns({
        "_row": F.monotonically_increasing_id(), "_fp": fingerprint(F.col("text"))}), "numbered", folder, TEXT_ROWS)
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row")
    firsts = stage(numbered.groupBy("_fp").agg(F.min(place).alias("first")), "firsts", folder)
    groups = near_duplicate_groups(firsts.select(F.col("first._row").alias("doc_id"), F.col("_fp").alias("fp")))
    kept = firsts.join(groups, F.col("_fp") == F.col("fp")).groupBy("component_id").agg(F.min("first").alias("first"))
    # The kept rows grow with the documents, so they are never broadcast; as the smaller side they are hashed, and texts aren't sorted.
    return numbered.join(kept.select("first._row").hint("shuffle_hash"), "_row", "left_semi").select(*documents.columns)
