"""Refresh the sales tables from the export files that arrived since the last run.

Each table's landed CSV files are read as a stream whose checkpoint remembers
the files of all finished runs.  A run adds its rows to the silver, audit and
gold tables in folders of its own, ``run=<n>``.  One that failed is repeated
with the same files and overwrites what it had written, so rows are neither
lost nor repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake import contracts as C
from rutalake.operators import quality, star
from rutalake.operators.cleaning import dedup_rows, type_customers, type_products
from rutalake.sources import bronze, lake
from rutalake.sources.raw import RAW_SCHEMAS
from rutalake.streaming.jobs import run_available

_TYPED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "clientes": lambda raw: dedup_rows(type_customers(raw)),
    "catalogo": lambda raw: dedup_rows(type_products(raw)),
    "pedidos": quality.typed_orders,
}


def _add(rows: DataFrame, path: str, run: int, time: str | None = None) -> DataFrame:
    """Write the rows that no earlier run brought to the table at ``path``, and return them.

    Rows are equal if all their columns are, NULLs included.  With ``time``
    only earlier rows of the same span of that column are read.
    """
    spark = rows.sparkSession
    if run > 1 and lake.existing_schema(spark, path) is not None:
        earlier = spark.read.parquet(path).where(F.col("run") < run).select(*rows.columns)
        if time:
            first, last = rows.agg(F.min(time), F.max(time)).first()
            earlier = earlier.where(F.col(time).isNull() | F.col(time).between(F.lit(first), F.lit(last)))
        rows = rows.subtract(earlier)
    own = os.path.join(path, f"run={run}")
    lake.write_parquet(rows, own)
    return spark.read.parquet(own)


def _refresh_table(spark: SparkSession, table: C.TableContract, bronze_root: str, root: str) -> None:
    folder = bronze.table_folder(bronze_root, table.name)
    # A file whose header differs from the contract fails the run instead of filling the wrong columns.
    new_files = spark.readStream.schema(RAW_SCHEMAS[table.name]).options(**bronze.READ_OPTIONS, enforceSchema="false").csv(folder)
    silver, audit, gold = (os.path.join(root, layer) for layer in ("silver", "audit", "gold"))

    def write(batch: DataFrame, batch_id: int) -> None:
        run = batch_id + 1
        checked = quality.quarantine(table.name, _TYPED[table.name](batch), quality.AUDIT_RULES).persist()
        try:
            rejected = checked.where(~F.col("valid")).select(
                F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_key"), "reasons",
                F.to_json(F.struct(*table.columns)).alias("row"))
            _add(rejected, os.path.join(audit, table.name), run)
            new = _add(checked.where("valid").select(*table.columns), os.path.join(silver, table.name), run,
                       "fecha" if table.name == "pedidos" else None)
        finally:
            checked.unpersist()
        if table.name == "clientes":
            lake.write_parquet(star.dim_customer(new), os.path.join(gold, "dim_cliente", f"run={run}"))
        elif table.name == "catalogo":
            lake.write_parquet(star.dim_product(new, typed=True), os.path.join(gold, "dim_producto", f"run={run}"))
        else:
            fact = star.fact_orders(new)
            lake.write_parquet(fact, os.path.join(gold, "fact_pedidos", f"run={run}"))
            _add(star.dim_time(fact), os.path.join(gold, "dim_tiempo"), run, "fecha")

    run_available(new_files, write, os.path.join(root, "state", table.name))


def refresh_new_files(spark: SparkSession, bronze_root: str, root: str) -> None:
    """Bring the tables under ``root`` up to date with the files landed under ``bronze_root``.

    Only files that no finished run has read are read.  Rows are typed,
    checked and set aside as in a full refresh; a row equal to an earlier one
    adds nothing, and an order whose amount came as a number or not at all
    keeps counting if it comes again with other text.  Without new files
    nothing changes.  ``run`` numbers the runs that brought files of a table.
    """
    for table in C.SALES_TABLES:
        _refresh_table(spark, table, bronze_root, root)


def read_refreshed(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A refreshed table with the number of the run that first brought each row."""
    return spark.read.parquet(os.path.join(root, layer, table))
