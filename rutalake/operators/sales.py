"""Sales reports over the order fact and the star join.

Revenue is always the sum of amounts rounded half up to cents, as an exact
decimal (see :mod:`rutalake.functions.money`).  Every grouping keeps text
exactly as stored and treats NULL as its own group.  Aggregates combine
map-side, so a customer holding a large share of orders costs one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rutalake.functions.money import cents, revenue
from rutalake.operators.cleaning import calendar_parts
from rutalake.operators.sequences import exact_percentiles, ordered_prefix, running_max, top_k_per_group


def orders_and_revenue(df: DataFrame, *by: str) -> DataFrame:
    """Row count and revenue per group of ``by``."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"), revenue("monto").alias("revenue")
    )


def sales_by_segment(star: DataFrame) -> DataFrame:
    return orders_and_revenue(star, "zona", "tipo_cliente")


def sales_by_product_attributes(star: DataFrame) -> DataFrame:
    return orders_and_revenue(star, "categoria", "tipo_entrega")


def sales_time_series(fact: DataFrame) -> DataFrame:
    return orders_and_revenue(calendar_parts(fact), "anio", "mes")


def sales_by_weekday_hour(fact: DataFrame) -> DataFrame:
    return orders_and_revenue(calendar_parts(fact), "dia_semana", "hora")


def sales_by_status(fact: DataFrame) -> DataFrame:
    return orders_and_revenue(fact, "estado")


def sales_cube_zone_category(star: DataFrame) -> DataFrame:
    """Revenue by (zone, category), by zone, by category and in total."""
    return star.cube("zona", "categoria").agg(
        F.grouping("zona").alias("_gz"),
        F.grouping("categoria").alias("_gc"),
        F.count(F.lit(1)).alias("orders"),
        revenue("monto").alias("revenue"),
    ).select(
        "zona", "categoria",
        (F.col("_gz") == 1).alias("all_zones"),
        (F.col("_gc") == 1).alias("all_categories"),
        "orders", "revenue",
    )


def customer_revenue(fact: DataFrame) -> DataFrame:
    """Orders and revenue per customer code; NULL codes and NULL revenue left out."""
    return (
        orders_and_revenue(fact.where(F.col("id_cliente").isNotNull()), "id_cliente")
        .where(F.col("revenue").isNotNull())
    )


def top_customers_by_revenue(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per task travel; ranking the final ``k`` rows is trivial.
    """
    order = [F.col("revenue").desc(), F.col("id_cliente").asc()]
    top = customer_revenue(fact).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id_cliente", "orders", "revenue"
    )


def revenue_pareto_customers(fact: DataFrame) -> DataFrame:
    """Every customer ranked by revenue with the cumulative share of the total."""
    per_customer = customer_revenue(fact).select("id_cliente", "revenue")
    order = [F.col("revenue").desc(), F.col("id_cliente").asc()]
    ranked = ordered_prefix(
        per_customer, order, {"rank": F.lit(1).cast("long"), "running": F.col("revenue")}
    )
    # The grand total is one number; it comes back to the Spark driver and
    # enters the plan as a literal.
    grand_total = per_customer.agg(F.sum("revenue").cast("double")).first()[0]
    out = ranked
    total = F.nullif(F.lit(grand_total).cast("double"), F.lit(0.0))
    share = F.col("running").cast("double") / total
    prev_share = (F.col("running") - F.col("revenue")).cast("double") / total
    return out.select(
        F.col("rank").cast("long").alias("rank"),
        "id_cliente",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        share.alias("cumulative_share"),
        (prev_share < 0.8).alias("in_top_80"),
    )


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue inside each product category."""
    per_product = (
        fact.where(F.col("id_producto").isNotNull())
        .groupBy("id_producto").agg(revenue("monto").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    categories = products.select("id_producto", "categoria").distinct()
    placed = per_product.join(categories, "id_producto", "inner")
    order = [F.col("revenue").desc(), F.col("id_producto").asc()]
    ranked = top_k_per_group(placed, ["categoria"], order, k, out="rank", salt_on="id_producto")
    return ranked.select("categoria", F.col("rank").cast("int").alias("rank"), "id_producto", "revenue")


def customer_rank_in_zone(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers by revenue inside each zone, ties sharing a rank.

    The rank is 1 plus the customers of the zone with strictly higher
    revenue: distinct (zone, revenue) values are counted, prefix-summed in
    descending revenue order, and joined back, so no zone is ranked in a
    single task.
    """
    per_customer = customer_revenue(fact).select("id_cliente", "revenue")
    zones = customers.select("id_cliente", "zona").distinct()
    placed = per_customer.join(zones, "id_cliente", "inner")
    ties = placed.groupBy("zona", "revenue").agg(F.count(F.lit(1)).alias("_n"))
    ahead = ordered_prefix(ties, [F.col("revenue").desc()], {"_through": F.col("_n")}, partition_by=["zona"])
    ahead = ahead.select(
        F.col("zona").alias("_z"), F.col("revenue").alias("_rv"),
        (F.col("_through") - F.col("_n") + 1).alias("zone_rank"),
    )
    totals = ties.groupBy("zona").agg(F.sum(F.col("revenue") * F.col("_n")).alias("_zone_total"))
    totals = totals.select(F.col("zona").alias("_tz"), "_zone_total")
    out = (
        placed.join(ahead, F.col("zona").eqNullSafe(F.col("_z")) & (F.col("revenue") == F.col("_rv")))
        .join(totals, F.col("zona").eqNullSafe(F.col("_tz")))
    )
    return out.select(
        "zona", "id_cliente", "revenue",
        F.col("zone_rank").cast("int").alias("zone_rank"),
        (F.col("revenue").cast("double") / F.nullif(F.col("_zone_total").cast("double"), F.lit(0.0))).alias("zone_share"),
    )


def cumulative_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with the running total from the first month.

    The monthly series has one row per calendar month, a size fixed by the
    time span, so a single ordered window over it is cheap.
    """
    monthly = sales_time_series(fact).where(F.col("anio").isNotNull() & F.col("mes").isNotNull())
    w = Window.orderBy("anio", "mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "anio", "mes", "revenue",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)"))).over(w)
        .cast("decimal(38,2)").alias("running_revenue"),
    )


def zone_revenue_growth(star: DataFrame) -> DataFrame:
    """Revenue per zone and month beside the zone's previous calendar month."""
    monthly = orders_and_revenue(
        star.where(F.col("anio").isNotNull() & F.col("mes").isNotNull()), "zona", "anio", "mes"
    ).withColumn("_m", F.col("anio") * 12 + F.col("mes") - 1)
    prev = monthly.select(
        F.col("zona").alias("_pz"), (F.col("_m") + 1).alias("_pm"), F.col("revenue").alias("prev_revenue")
    )
    out = monthly.join(
        prev, F.col("zona").eqNullSafe(F.col("_pz")) & (F.col("_m") == F.col("_pm")), "left"
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double"))
        / F.col("prev_revenue").cast("double"),
    )
    return out.select(
        "zona", F.col("anio").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes"),
        "revenue", "prev_revenue", growth.alias("growth"),
    )


def late_delivery_revenue_by_zone(star: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Revenue of orders with a late delivery attempt, beside total revenue, per zone."""
    late_ids = (
        deliveries.where(F.col("hora_real") > F.col("hora_programada"))
        .select("id_pedido").distinct().withColumn("_late", F.lit(True))
    )
    flagged = star.join(late_ids, "id_pedido", "left").withColumn(
        "_late", F.coalesce(F.col("_late"), F.lit(False))
    )
    out = flagged.groupBy("zona").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue("monto").alias("revenue"),
        F.count_if(F.col("_late")).alias("late_orders"),
        F.sum(F.when(F.col("_late"), cents("monto"))).cast("decimal(28,2)").alias("late_revenue"),
    )
    share = F.when(
        F.col("revenue").isNotNull() & (F.col("revenue") != 0),
        F.col("late_revenue").cast("double") / F.col("revenue").cast("double"),
    )
    return out.select("zona", "orders", "revenue", "late_orders", "late_revenue", share.alias("late_share"))


def customer_first_last_order(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente").agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("fecha").alias("first_order"),
            F.max("fecha").alias("last_order"),
            F.count_distinct(F.year("fecha"), F.month("fecha")).cast("int").alias("active_months"),
        )
    )


def monthly_customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers first seen in a month, and how many order again each later month.

    Work runs on distinct (customer, month) pairs, so a customer costs at
    most one row per calendar month whatever its order volume.
    """
    active = (
        fact.where(F.col("id_cliente").isNotNull() & F.col("fecha").isNotNull())
        .select("id_cliente", F.trunc(F.to_date("fecha"), "month").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("id_cliente")
    cohorts = active.withColumn("cohort_month", F.min("month").over(w))
    cohorts = cohorts.withColumn(
        "months_since",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    counts = cohorts.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        F.col("cohort_month").alias("_c"), F.col("customers").alias("cohort_size")
    )
    return counts.join(sizes, F.col("cohort_month") == F.col("_c")).select(
        "cohort_month", "months_since", "customers", "cohort_size"
    )


def order_amount_histogram(fact: DataFrame) -> DataFrame:
    """Orders and revenue per power-of-ten band of the amount."""
    m = F.col("monto")
    guess = F.floor(F.log10(m)).cast("int")
    band = (
        F.when(F.pow(F.lit(10.0), guess + 1) <= m, guess + 1)
        .when(F.pow(F.lit(10.0), guess) > m, guess - 1)
        .otherwise(guess)
    )
    banded = fact.where(m.isNotNull() & (m > 0)).withColumn("band", band.cast("int"))
    return orders_and_revenue(banded, "band").select(
        "band", F.pow(F.lit(10.0), F.col("band")).alias("lower_bound"), "orders", "revenue"
    )


def customer_order_intervals(fact: DataFrame) -> DataFrame:
    """Count, mean, median and maximum hours between a customer's distinct order times.

    The previous order time comes from a day-bucketed carry-forward, so the
    busiest customer is spread over one task per day of orders; the summary
    is then an ordinary aggregate.
    """
    times = (
        fact.where(F.col("id_cliente").isNotNull() & F.col("fecha").isNotNull())
        .select("id_cliente", "fecha").distinct()
    )
    with_prev = running_max(times, ["id_cliente"], ["fecha"], F.col("fecha"), "_prev", inclusive=False)
    gaps = with_prev.where(F.col("_prev").isNotNull()).select(
        "id_cliente",
        (F.expr("timestampdiff(MICROSECOND, _prev, fecha)") / F.lit(3.6e9)).alias("hours"),
    )
    summary = gaps.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )
    medians = exact_percentiles(gaps, ["id_cliente"], "hours", {"median_hours": 0.5})
    return summary.join(medians.drop("n"), "id_cliente").select(
        "id_cliente", "intervals", "mean_hours", "median_hours", "max_hours"
    )


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    rows = fact.where(F.col("fecha").isNotNull() & F.col("id_cliente").isNotNull())
    return rows.groupBy(
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes")
    ).agg(F.approx_count_distinct("id_cliente", rsd).cast("long").alias("customers_estimate"))


def approx_amount_quantiles_by_category(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of amounts per category."""
    rows = star.where(F.col("monto").isNotNull())
    q = F.percentile_approx("monto", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "categoria", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
