"""A model that flags critical cargo temperature from a truck's recent readings.

Each distinct reading is labelled by its device (critical or not).  Its
features come only from the same truck's earlier readings that day (the
last three temperatures, their mean and trend, the minutes since the last
reading, whether there is any history) plus the hour of day, so the model predicts the label before the
current reading is taken.  Windows are partitioned by (truck, day), which
bounds a task by one truck's day of readings.

Training is Spark ML logistic regression on readings before a time cut;
the later readings are held out for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rutalake.contracts import CRITICAL_LABEL
from rutalake.operators.sequences import ordered_prefix

FEATURES = ("has_history", "prev1", "prev2", "prev3", "prev_mean", "prev_trend", "gap_minutes", "hour")


def reading_features(readings: DataFrame) -> DataFrame:
    """Label and past-only features for every distinct reading with a truck and time."""
    rows = readings.dropDuplicates().where(F.col("vehiculo").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.withColumn("day", F.to_date("timestamp"))
    w = Window.partitionBy("vehiculo", "day").orderBy("timestamp", "latitud", "longitud", "temperatura")
    lagged = rows.select(
        "vehiculo", "timestamp",
        F.coalesce(F.col("evento") == F.lit(CRITICAL_LABEL), F.lit(False)).cast("double").alias("label"),
        F.lag("temperatura", 1).over(w).alias("prev1"),
        F.lag("temperatura", 2).over(w).alias("prev2"),
        F.lag("temperatura", 3).over(w).alias("prev3"),
        F.lag("timestamp", 1).over(w).alias("_prev_ts"),
        F.hour("timestamp").cast("double").alias("hour"),
    )
    # Shorter histories repeat the latest known temperature; a reading with
    # no earlier reading that day has zeros and has_history = 0.
    p1 = F.col("prev1")
    p2 = F.coalesce("prev2", "prev1")
    p3 = F.coalesce("prev3", "prev2", "prev1")
    return lagged.select(
        "vehiculo", "timestamp", "label",
        p1.isNotNull().cast("double").alias("has_history"),
        F.coalesce(p1, F.lit(0.0)).alias("prev1"),
        F.coalesce(p2, F.lit(0.0)).alias("prev2"),
        F.coalesce(p3, F.lit(0.0)).alias("prev3"),
        F.coalesce((p1 + p2 + p3) / 3, F.lit(0.0)).alias("prev_mean"),
        F.coalesce(p1 - p3, F.lit(0.0)).alias("prev_trend"),
        F.coalesce(F.expr("timestampdiff(SECOND, _prev_ts, timestamp)") / F.lit(60.0), F.lit(0.0)).alias("gap_minutes"),
        "hour",
    )


@dataclass
class TrainedModel:
    model: PipelineModel
    cutoff: object
    metrics: DataFrame


def train_critical_label_model(readings: DataFrame, holdout_share: float = 0.2) -> TrainedModel:
    """Fit on the earlier readings, evaluate on the latest ``holdout_share`` of time."""
    # Fitting makes several passes (imputer, scaler, optimizer iterations);
    # keeping the features avoids recomputing the windows on each pass.
    data = reading_features(readings).persist(StorageLevel.MEMORY_AND_DISK)
    cutoff = data.select(
        F.percentile_approx(F.unix_micros(F.col("timestamp").cast("timestamp")), 1 - holdout_share, 10000)
    ).first()[0]
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    train, test = data.where(micros < cutoff), data.where(micros >= cutoff)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, tol=1e-4, regParam=0.01),
    ])
    model = pipeline.fit(train)
    metrics = evaluate(model, train, "train").unionByName(evaluate(model, test, "held_out"))
    metrics = metrics.sparkSession.createDataFrame(metrics.collect(), metrics.schema)
    data.unpersist()
    return TrainedModel(model, cutoff, metrics)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Exact area under the ROC curve (None without both classes).

    Scores are counted per distinct value (positives and negatives), the
    negatives below each value come from a distributed prefix sum, and the
    area is the probability that a positive outscores a negative, ties
    counting half.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    ranked = ordered_prefix(per_score, [F.col(score).asc()], {"_neg_through": F.col("_neg")})
    wins = (F.col("_neg_through") - F.col("_neg") + F.col("_neg") / 2.0) * F.col("_pos")
    return ranked.agg(
        (F.sum(wins) / F.nullif(F.sum("_pos") * F.sum("_neg"), F.lit(0))).alias("roc_auc")
    ).first()[0]


def evaluate(model: PipelineModel, data: DataFrame, split: str) -> DataFrame:
    """Rows, positives, accuracy, precision, recall and ROC AUC of ``model`` on ``data``."""
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    auc = roc_auc(scored)
    hit = F.col("prediction") == F.col("label")
    tp = (F.col("prediction") == 1) & (F.col("label") == 1)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("long").alias("positives"),
        F.avg(hit.cast("double")).alias("accuracy"),
        (F.count_if(tp) / F.nullif(F.count_if(F.col("prediction") == 1), F.lit(0))).alias("precision"),
        (F.count_if(tp) / F.nullif(F.count_if(F.col("label") == 1), F.lit(0))).alias("recall"),
    ).select(F.lit(split).alias("split"), "*", F.lit(auc).cast("double").alias("roc_auc"))
