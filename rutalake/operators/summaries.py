"""Small monthly summaries of orders that answer questions about any longer period.

A summary holds sketches of a category's customers and amounts in one month.
Sketches of several months merge into that of the whole period, in which a
customer of several months counts once, so no question reads orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log2 of the places in a sketch of distinct customers; the standard error is 0.8 %.
CUSTOMER_PLACES = 14
#: Amounts kept at each level of a sketch; a quantile's rank is about 0.2 % off at most.
AMOUNTS_KEPT = 4096


def monthly_summaries(star: DataFrame) -> DataFrame:
    """One row (categoria, month, orders, customers, amounts) per category and calendar month.

    Orders without a date or an amount are left out; NULL is a category of
    its own.  ``customers`` and ``amounts`` are sketches, which are combined
    map-side, so a category with most orders costs one sketch per task.
    """
    return star.where("fecha is not null and monto is not null").groupBy(
        "categoria", F.trunc(F.to_date("fecha"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("id_cliente", CUSTOMER_PLACES).alias("customers"),
        F.kll_sketch_agg_double("monto", AMOUNTS_KEPT).alias("amounts"))


def rolling_sales(summaries: DataFrame, months: int = 3) -> DataFrame:
    """Orders, estimated customers and median amount per category over each month and the ``months - 1`` before it.

    Periods end in every month up to the latest summary of any category; a
    category without orders in a period has no row for it.
    """
    latest = summaries.agg(F.max("month")).first()[0]
    ends = F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))
    periods = summaries.withColumn("month", F.explode(ends)).where(F.col("month") <= F.lit(latest))
    return periods.groupBy("categoria", "month").agg(
        F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("amounts", AMOUNTS_KEPT), F.lit(0.5)).alias("median_estimate"))
