"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns give the spans that are certain.  Loose generators propose
more spans, which may overlap those.  Boosted trees learn from format and
context which proposals look like personal data, and a calibrated threshold
selects the ones to add.  All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rutalake.session import run_folder, stage

#: Strict patterns, with possessive loops and fixed starts so that long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns for the same kinds: addresses in other alphabets, longer dotted numbers, any grouping of digits.
LOOSE = {
    "email": r"(?:\G|(?<![^\s@,;<>()]))[^\s@,;<>()]++@[^\s@,;<>()]++",
    "ip": r"(?:\G|(?<![0-9A-Za-z]))[0-9A-Fa-f]*+(?:[.:][0-9A-Fa-f]++){3,7}+",
    "card": r"(?:\G|(?<![0-9A-Za-z]))[0-9]{4}(?:[\x20./_-]?[0-9]){8,16}+(?![0-9A-Za-z])",
    "phone": r"(?:\G|(?<![0-9A-Za-z]))[+(]*+[0-9](?:[\x20()./-]{0,3}+[0-9]){6,14}+(?![0-9A-Za-z])",
}
KINDS = tuple(STRICT)
#: Fewest and most digits of a certain card number.
CARD_DIGITS = (16, 19)
#: Proposals that the trees are grown on, at most; chosen by a hash of their place.
TRAINING_ROWS = 50_000
TREES, DEPTH = 8, 3
#: Share of the selected proposals that must be certain spans, measured on documents kept out of training.
PRECISION = 0.98
_CONTEXT = 24
_PHONE_WORD = r"(tel|phone|fon|fax|call|mobil|whatsapp)\W*\w*\W*$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def part(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), part)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    """Whether a strict match also has the number of digits, check digit or range of its kind."""
    digits = _digits(match)
    octet = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return (
        F.when(kind == "card", F.when(F.length(digits).between(*CARD_DIGITS), _passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == "ip", match.rlike(rf"^({octet}\.){{3}}{octet}$"))
        .otherwise(True))


def _matches(texts: DataFrame, kind: str, pattern: str, strict: bool) -> DataFrame:
    """Rows for all matches of a pattern, with their place and the text around them."""
    between = F.split("text", pattern, -1)
    found = texts.select("row", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"), between.alias("between"))
    rows = found.where(F.size("found") > 0).select("row", F.posexplode(F.arrays_zip(
        F.col("found").alias("match"), F.expr("slice(between, 1, size(found))").alias("before"),
        F.expr("slice(between, 2, size(found))").alias("after"))).alias("number", "m"))
    return rows.select(
        "row", F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), "number", "m.match",
        F.char_length("m.before").alias("gap"), F.char_length("m.match").alias("length"),
        F.expr(f"right(m.before, {_CONTEXT})").alias("before"), F.expr("left(m.after, 8)").alias("after"))


def _spans(texts: DataFrame) -> DataFrame:
    """Certain spans and proposals, the latter with ``known``: whether they overlap a certain span."""
    rows = None
    for strict, patterns in ((True, STRICT), (False, LOOSE)):
        for kind, pattern in patterns.items():
            part = _matches(texts, kind, pattern, strict)
            rows = part if rows is None else rows.unionByName(part)
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("number")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn("start", F.col("end") - F.col("length"))
    sure = placed.where(~F.col("strict") | _is_valid(F.col("kind"), F.col("match")))
    by_start = Window.partitionBy("row").orderBy("start")
    last_end = F.max(F.when(F.col("strict"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(F.col("strict"), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    overlaps = F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))
    return sure.withColumn("known", overlaps)


def _judged() -> Column:
    """Whether a proposal can be learned from: it is certain, or surely wrong.

    A proposal beside all certain spans is surely wrong if its kind's strict
    pattern could have matched that form, or if it reads as another thing: a
    date, time, amount, hardware address, or a bare number without a word for
    phones before it.  Any other form, such as a phone number without country
    code, is neither right nor wrong.
    """
    kind, match = F.col("kind"), F.col("match")
    strict_form = (
        F.when(kind == "card", F.length(_digits(match)).between(*CARD_DIGITS) & ~match.rlike("[./_]"))
        .when(kind == "phone", match.startswith("+") & ~match.contains("/"))
        .when(kind == "ip", match.rlike(r"^[0-9]+(\.[0-9]+){3}$"))
        .otherwise(~match.rlike(r"[^\x00-\x7F]")))
    other_thing = F.when(kind == "phone", match.rlike(
        r"^((19|20)[0-9]{2}([./-])[0-9]{1,2}\3[0-9]{1,2}\b.*|[0-9]{1,2}([./-])[0-9]{1,2}\4(19|20)[0-9]{2}\b.*|[0-9]{1,3}([. ][0-9]{3})+|[0-9]+(\.[0-9]+){3}|[0-9]+\.[0-9]+)$")
        | match.rlike("^[0-9]+$") & ~F.lower("before").rlike(_PHONE_WORD)).when(kind == "ip", match.rlike(
            r"^([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}$|^[0-9]{1,2}(:[0-9]{2}){2}[.:][0-9]+$")).otherwise(False)
    return F.when(F.col("known"), ~other_thing | (kind == "ip")).otherwise(strict_form | other_thing)


def _features() -> Column:
    """Format and context of a proposal, as a vector.

    Nothing in it tells only whether the strict pattern allows the form, such
    as a leading "+" or letters of other alphabets.
    """
    match, digits = F.col("match"), F.length(_digits(F.col("match")))
    before = F.lower("before")
    flags = [
        *(F.col("kind") == kind for kind in KINDS), match.contains("("), match.rlike("[0-9]{5}"),
        match.rlike(r"@[^@]*\.\p{L}{2,}$"), before.rlike(_PHONE_WORD), before.rlike(r"(mail|contact|kontakt|write)\W*\w*\W*$"),
        before.rlike(r"(card|visa|karte|carte|tarjeta|iban)\W*\w*\W*$"), before.rlike(r"(ip|host|server|addr\w*)\W*$"),
        (F.col("kind") == "card") & _passes_luhn(_digits(match)), before.rlike(r"[$€£#=v]\s*$"), F.col("after").rlike(r"^\s*(%|€|\$|[ap]m\b|[0-9])"),
    ]
    numbers = [F.col("length"), digits, F.length(F.regexp_replace(match, "[^ ().:/-]", "")), digits / F.col("length")]
    return array_to_vector(F.array(*(F.coalesce(x.cast("double"), F.lit(0.0)) for x in flags + numbers)))


def _selected(proposals: DataFrame) -> DataFrame:
    """The proposals beside certain spans that the calibrated trees select.

    A proposal is right if it overlaps a certain span.  Forms that the strict
    patterns cannot match are selected but not learned from.
    """
    rows = proposals.withColumns({"features": _features(), "label": F.col("known").cast("double"), "judged": _judged(),
                                  "kept_out": F.pmod(F.xxhash64("row"), F.lit(5)) == 0})
    training = stage(rows.where("judged and not kept_out").orderBy(F.xxhash64("row", "start", "kind")).limit(TRAINING_ROWS).select("features", "label"), "training")
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return rows.where(F.lit(False))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=4, featuresCol="features", labelCol="label").fit(training)
    scored = stage(model.transform(rows).withColumn("score", F.floor(1000 * vector_to_array("probability")[1]).cast("int")).select(
        "row", "kind", "start", "end", "known", "judged", "kept_out", "score"), "scored")
    right = total = 0
    threshold = None
    for bin_ in scored.where("judged and kept_out").groupBy("score").agg(F.count("*").alias("n"), F.sum(F.col("known").cast("int")).alias("k")).orderBy(F.desc("score")).collect():
        right, total = right + bin_.k, total + bin_.n  # a row for each of 1001 scores at most
        if right >= PRECISION * total:
            threshold = bin_.score
    return scored.where(~F.col("known") & (F.col("score") >= (1001 if threshold is None else threshold)))


def personal_data(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, certain, spans): arrays of (place, start, end, kind) by kind as in ``KINDS``, then start.

    ``spans`` holds the certain spans and the selected proposals; ends are
    exclusive, in code points.  NULL and empty texts have none.  Rows that
    repeat are searched each for itself.
    """
    folder = run_folder(documents.sparkSession, "personal-data")
    may_hold = F.col("text").rlike("[0-9@]")
    texts = stage(documents.select("doc_id", F.when(may_hold, F.col("text")).alias("text"), F.monotonically_increasing_id().alias("row")), "texts", folder)
    found = stage(_spans(texts.where("text is not null")), "found", folder)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(place.alias("place"), "start", "end", "kind")
    added = _selected(found.where("not strict")).select("row", F.lit(False).alias("strict"), span.alias("span")).distinct()
    spans = found.where("strict").select("row", "strict", span.alias("span")).unionByName(added).groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("strict"), F.col("span")))).alias("certain"), F.sort_array(F.collect_list("span")).alias("spans"))
    return texts.select("doc_id", "row").join(spans, "row", "left").select("doc_id", "certain", "spans")


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of certain spans of each kind, a digest of their places, and all spans."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def text(spans: str) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    def count(place: int) -> Column:
        return F.coalesce(F.size(F.filter("certain", lambda s: s["place"] == place)), F.lit(0)).cast("long")

    counts = [count(place).alias(f"n_{kind}") for place, kind in enumerate(KINDS, 1)]
    return found.select("doc_id", *counts, F.sha2(text("certain"), 256).alias("base_sha256"), text("spans").alias("spans"))
