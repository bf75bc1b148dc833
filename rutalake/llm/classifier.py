"""Quality scores from a sparse ensemble of rules over text statistics.

Decision trees are grown on labelled documents.  Every path from a root to a
node is a rule: a conjunction of conditions on the statistics.  A logistic
regression with a lasso penalty keeps few of them, and those are compiled
into one Spark column.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import log
from operator import and_

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake.session import stage

#: Labelled rows that the model is fitted on, at most; chosen by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
LASSO = 0.002
GOOD_FROM = 0.3

FEATURES = ("words", "word_length", "distinct_share", "top_share", "pair_share", "capital_share", "digit_share",
            "symbol_share", "mark_share", "line_words", "repeated_line_share")
_CAPITALS, _SMALL, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
_SYMBOLS, _MARKS = b"#*$%&|<>{}[]=_~^\\@", b"!?.,;:"

#: Conditions (feature, whether it is above, threshold) that hold together.
Rule = tuple[tuple[str, bool, float], ...]


def _features(text: bytes) -> tuple[float, ...]:
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n, counts = max(1, len(words)), Counter(words)

    def share(characters: bytes, of: int) -> float:
        return (len(text) - len(text.translate(None, characters))) / max(1, of)

    return (
        float(len(words)), sum(map(len, words)) / n, len(counts) / n, max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        share(_CAPITALS, len(text) - len(text.translate(None, _CAPITALS + _SMALL))),
        share(_DIGITS, len(text)), share(_SYMBOLS, n), share(_MARKS, n),
        len(words) / max(1, len(lines)), 1 - len(set(lines)) / max(1, len(lines)),
    )


def text_features(text: Column) -> Column:
    """The statistics named in ``FEATURES`` as a struct of doubles; NULL counts as empty."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:double" for name in FEATURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [_features(t.as_py() or b"") for t in texts]
        columns = zip(*rows, strict=True) if rows else [[] for _ in FEATURES]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], FEATURES)

    return measure(text.cast("binary"))


def _paths(node, so_far: Rule = ()) -> list[Rule]:
    """The rule of every node below ``node`` of a fitted tree."""
    if node.getClass().getSimpleName() == "LeafNode":
        return []
    split = node.split()
    found = []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        rule = (*so_far, (FEATURES[split.featureIndex()], above, split.threshold()))
        found += [rule, *_paths(child, rule)]
    return found


def _holds(rule: Rule, features: str) -> Column:
    terms = [F.col(f"{features}.{name}") > limit if above else F.col(f"{features}.{name}") <= limit for name, above, limit in rule]
    return reduce(and_, terms).cast("double")


def fit_rules(labelled: DataFrame) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules from rows (features, label), label being 0 or 1.

    Without both labels there are no rules, and the intercept gives the label's share.
    """
    n, good = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, n):
        return log((good + 0.5) / (n - good + 0.5)), []
    inputs = array_to_vector(F.array(*(f"features.{name}" for name in FEATURES)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=9, labelCol="label", featuresCol="inputs").fit(
        labelled.select("label", inputs.alias("inputs")))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())})
    if not rules:
        return log(good / (n - good)), []
    held = array_to_vector(F.array(*(_holds(rule, "features") for rule in rules)))
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=50, standardization=False, labelCol="label", featuresCol="held").fit(
        labelled.select("label", held.alias("held")))
    return model.intercept, [(w, rule) for w, rule in zip(model.coefficients.toArray().tolist(), rules, strict=True) if w]


def compiled(intercept: float, rules: list[tuple[float, Rule]], features: str) -> Column:
    """Probability of label 1 as a column over the struct column ``features``."""
    total = reduce(lambda a, b: a + b, (F.lit(w) * _holds(rule, features) for w, rule in rules), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted) for every document.

    Labels are learned from documents that are not held out: the CRC-32 of a
    held-out id is divisible by 5.  The features come from the text alone.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measured = stage(documents.select("doc_id", held_out.alias("held_out"), text_features(F.col("text")).alias("features")), "features")
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    training = measured.where(~F.col("held_out")).join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    intercept, rules = fit_rules(stage(training.select("features", "label"), "training"))
    score = compiled(intercept, rules, "features")
    return measured.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the table of labels."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
