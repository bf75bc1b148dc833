"""Sales report jobs: each takes a session and the folder of raw tables.

The star schema is rebuilt from the raw exports on every call, as the
silver-to-gold job would build it: typed, deduplicated, quality-filtered
orders form the fact; customers and products form the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rutalake.operators import customers, quality, sales, star, summaries
from rutalake.session import stage
from rutalake.sources.raw import read_raw, read_sales


def fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_orders_from_raw(read_raw(spark, folder, "pedidos"))


def star_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_sales(spark, folder)
    return star.star_join(
        star.fact_orders_from_raw(raw["pedidos"]),
        star.dim_customer(raw["clientes"]),
        star.dim_product(raw["catalogo"]),
    )


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    from rutalake.operators.cleaning import type_orders

    return type_orders(read_raw(spark, folder, "pedidos"))


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    from rutalake.operators.cleaning import dedup_rows

    return dedup_rows(parse_orders(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(read_raw(spark, folder, "clientes"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(read_raw(spark, folder, "catalogo"))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_time(fact(spark, folder))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return fact(spark, folder)


def star_join_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star_rows(spark, folder)


def quarantine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated sales row with the rules it breaks.

    The classified rows are written once; rejected rows are then written to
    the audit table from that copy, and the classification is read back.
    """
    from rutalake.plans.sales_jobs import write_quarantine

    return write_quarantine(spark, read_sales(spark, folder))


def check_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_key_unique(quality.typed_sales(read_sales(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_sales(spark, folder)
    raw["entregas"] = read_raw(spark, folder, "entregas")
    raw["sensores"] = read_raw(spark, folder, "sensores")
    return quality.check_foreign_keys(raw)


def check_numeric_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_numeric_amounts(read_raw(spark, folder, "pedidos"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    tables = {n: read_raw(spark, folder, n) for n in ("clientes", "catalogo", "pedidos", "entregas")}
    return quality.column_profile(tables)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_sales(spark, folder)
    raw["entregas"] = read_raw(spark, folder, "entregas")
    raw["sensores"] = read_raw(spark, folder, "sensores")
    return quality.data_quality_report(raw)


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_segment(star_rows(spark, folder))


def sales_by_product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_product_attributes(star_rows(spark, folder))


def sales_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_time_series(fact(spark, folder))


def sales_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_weekday_hour(fact(spark, folder))


def sales_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_status(fact(spark, folder))


def sales_cube_zone_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_cube_zone_category(star_rows(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_customers_by_revenue(fact(spark, folder))


def revenue_pareto_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_pareto_customers(fact(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_per_category(fact(spark, folder), dim_product(spark, folder))


def customer_rank_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_rank_in_zone(fact(spark, folder), dim_customer(spark, folder))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cumulative_monthly_revenue(fact(spark, folder))


def zone_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.zone_revenue_growth(star_rows(spark, folder))


def late_delivery_revenue_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return sales.late_delivery_revenue_by_zone(star_rows(spark, folder), read_raw(spark, folder, "entregas"))


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_first_last_order(fact(spark, folder))


def monthly_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_customer_cohorts(fact(spark, folder))


def order_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_amount_histogram(fact(spark, folder))


def customer_order_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_order_intervals(fact(spark, folder))


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_customers_monthly(fact(spark, folder))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_amount_quantiles_by_category(star_rows(spark, folder))


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_master(read_raw(spark, folder, "clientes"), fact(spark, folder))


def rolling_quarter_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and median amount per category over three months, from stored monthly summaries."""
    return summaries.rolling_sales(stage(summaries.monthly_summaries(star_rows(spark, folder)), "monthly-summaries"))
