"""Weekly demand forecasts per delivery zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rutalake.session import stage

#: Weeks whose mean demand can serve as forecast; powers of two keep the means exact.
SPANS = (1, 2, 4, 8, 16)
PAST_WEEKS, COMING_WEEKS = 8, 3


def weekly_delivery_forecast(deliveries: DataFrame) -> DataFrame:
    """Rows (zona, week_start, actual, forecast) for the last complete weeks, the open one and the coming ones.

    A forecast is the zone's mean demand over the latest weeks.  How many
    weeks is decided anew for each week: the span with the smallest total
    error in all weeks before it.  After counting deliveries per zone and
    week, the work is bounded by the number of zones and weeks.
    """
    spark = deliveries.sparkSession
    counts = stage(deliveries.groupBy("zona", F.date_trunc("week", "hora_programada").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n")), "weekly-demand")
    first, latest = counts.agg(F.min("week_start"), F.max("week_start")).first()
    if latest is None:
        return spark.createDataFrame([], "zona string, week_start date, actual bigint, forecast double")
    shown = latest - dt.timedelta(weeks=PAST_WEEKS)
    weeks = F.sequence(F.lit(min(first, shown)), F.lit(latest), F.expr("INTERVAL 7 DAYS"))
    demand = counts.where("zona is not null").select("zona").distinct().withColumn("week_start", F.explode(weeks)).join(
        counts, ["zona", "week_start"], "left").select("zona", "week_start", F.coalesce("n", F.lit(0)).alias("n"))
    before = Window.partitionBy("zona").orderBy("week_start")
    guessed = stage(demand.withColumn("guesses", F.array(*(
        F.coalesce(F.avg("n").over(before.rowsBetween(-span, -1)), F.lit(0.0)) for span in SPANS))), "guesses")
    errors = guessed.groupBy("week_start").agg(*(
        F.sum(F.abs(F.col("guesses")[i] - F.col("n"))).alias(f"e{i}") for i in range(len(SPANS))))
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)  # one row per week
    best = errors.select("week_start", F.array_min(F.array(*(
        F.struct(F.coalesce(F.sum(f"e{i}").over(so_far), F.lit(0.0)).alias("error"), F.lit(i).alias("span")) for i in range(len(SPANS)))))["span"].alias("span"))
    forecast = guessed.join(best, "week_start").where(F.col("week_start") >= F.lit(shown)).select(
        "zona", "week_start", F.when(F.col("week_start") < F.lit(latest), F.col("n")).alias("actual"), F.get("guesses", F.col("span")).alias("forecast"))
    ahead = F.explode(F.array(*(F.lit(latest + dt.timedelta(weeks=i)) for i in range(1, COMING_WEEKS + 1))))
    return forecast.unionByName(forecast.where(F.col("week_start") == F.lit(latest)).withColumn("week_start", ahead))
