"""The sales refresh: raw exports -> bronze CSV -> silver -> gold -> warehouse.

Jobs take their input DataFrames (or folders) and output folders as
arguments.  The query functions at the end run a job in a fresh folder under
the session's shared scratch root and return what it wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake import contracts as C
from rutalake.operators import quality, star
from rutalake.operators.quality import QualityGateError
from rutalake.session import run_folder
from rutalake.sources import bronze, lake, warehouse
from rutalake.sources.raw import read_sales

# ---------------------------------------------------------------- silver


def silver_path(root: str, table: str) -> str:
    return os.path.join(root, table)


def bronze_to_silver(raw: Mapping[str, DataFrame], silver_root: str, fmt: str = "parquet") -> list:
    """Type, deduplicate and gate the three sales tables, then write silver.

    Every table is checked before any is written; when a rule fails the job
    raises :class:`QualityGateError` carrying the full report and silver is
    left as it was.  Returns the report rows on success.
    """
    typed = quality.typed_sales(raw)
    gate = quality.run_gate(typed)
    if not gate.passed:
        failed = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in gate.failures())
        raise QualityGateError(f"quality gate failed: {failed}", gate.rows)
    for contract in C.SALES_TABLES:
        lake.write_evolving(typed[contract.name].select(*contract.columns),
                            silver_path(silver_root, contract.name), fmt)
    return gate.rows


def write_valid_silver(typed: Mapping[str, DataFrame], silver_root: str, audit_root: str | None = None,
                       fmt: str = "parquet") -> dict[str, tuple[int, int]]:
    """Write valid rows to silver and rejected rows (with reasons) to the audit table.

    Returns (valid, rejected) counts per table, counted from the written
    Parquet files (a column-free scan).
    """
    counts = {}
    for contract in C.SALES_TABLES:
        q = quality.quarantine(contract.name, typed[contract.name], quality.AUDIT_RULES)
        valid = q.where("valid").select(*contract.columns)
        path = silver_path(silver_root, contract.name)
        lake.write_evolving(valid, path, fmt)
        rejected = 0
        if audit_root is not None:
            bad = q.where(~F.col("valid")).select(
                F.lit(contract.name).alias("table_name"), F.col(contract.key).alias("row_key"),
                "reasons", F.to_json(F.struct(*contract.columns)).alias("row"),
            )
            audit = os.path.join(audit_root, contract.name)
            bad.write.mode("overwrite").parquet(audit)
            rejected = q.sparkSession.read.parquet(audit).count()
        counts[contract.name] = (lake.read_table(q.sparkSession, path, fmt).count(), rejected)
    return counts


# ---------------------------------------------------------------- gold


def gold_tables(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four star tables from silver customers, products and orders."""
    fact = star.fact_orders(silver["pedidos"])
    return {
        "dim_cliente": star.dim_customer(silver["clientes"]),
        "dim_producto": star.dim_product(silver["catalogo"], typed=True),
        "dim_tiempo": star.dim_time(fact),
        "fact_pedidos": fact,
    }


def silver_to_gold(spark: SparkSession, silver_root: str, gold_root: str, fmt: str = "parquet") -> list[tuple[str, int]]:
    """Build and overwrite the four gold tables; returns row counts read back."""
    silver = {c.name: lake.read_table(spark, silver_path(silver_root, c.name), fmt) for c in C.SALES_TABLES}
    out = []
    for name, df in gold_tables(silver).items():
        path = os.path.join(gold_root, name)
        lake.write_parquet(df, path)
        out.append((name, spark.read.parquet(path).count()))
    return out


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(os.path.join(gold_root, name)) for name in C.GOLD_TABLES}


# ---------------------------------------------------------------- refreshes


def sales_refresh(spark: SparkSession, tables: Mapping[str, DataFrame | None], root: str) -> list[tuple[str, str]]:
    """Land, discover, silver and gold in order; stop at the first failed stage.

    ``root`` holds ``bronze/``, ``silver/`` and ``gold/``.  A stage runs only
    when every earlier stage is done; later stages are reported skipped, so
    silver and gold keep their earlier contents on failure.
    """
    bronze_root, silver_root, gold_root = (os.path.join(root, p) for p in ("bronze", "silver", "gold"))

    def land() -> None:
        manifest = bronze.land_raw(tables, bronze_root)
        missing = [m.table_name for m in manifest if m.rows is None]
        if missing:
            raise bronze.LandingError(f"input tables missing: {', '.join(missing)}")

    def discover() -> None:
        bronze.discover_schema(spark, bronze_root).collect()

    def silver() -> None:
        bronze_to_silver(bronze.read_landed_sales(spark, bronze_root), silver_root)

    def gold() -> None:
        silver_to_gold(spark, silver_root, gold_root)

    statuses, failed = [], False
    for name, step in (("land", land), ("discover", discover), ("silver", silver), ("gold", gold)):
        if failed:
            statuses.append((name, "skipped"))
            continue
        try:
            step()
            statuses.append((name, "done"))
        except (QualityGateError, bronze.LandingError, lake.SchemaChangeError):
            statuses.append((name, "failed"))
            failed = True
    return statuses


def sales_refresh_quarantined(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> list[tuple]:
    """Refresh to gold without stopping: failing rows go to ``audit/`` with their rules.

    Fails only when a table has no rows.  Returns (table, rows_in,
    rows_valid, rows_rejected).
    """
    typed = quality.typed_sales(raw)
    empty = [c.name for c in C.SALES_TABLES if typed[c.name].limit(1).count() == 0]
    if empty:
        raise QualityGateError(f"tables without rows: {', '.join(empty)}", [])
    silver_root, audit_root, gold_root = (os.path.join(root, p) for p in ("silver", "audit", "gold"))
    counts = write_valid_silver(typed, silver_root, audit_root)
    silver_to_gold(spark, silver_root, gold_root)
    return [(name, v + r, v, r) for name, (v, r) in counts.items()]


def write_quarantine(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Classify every deduplicated sales row, write rejected rows to an audit table.

    The classification is written once under a fresh folder; the audit table
    is filtered from that copy.  Returns the classification read back.
    """
    root = run_folder(spark, "quarantine")
    report = quality.quarantine_report(quality.typed_sales(raw))
    report.write.mode("overwrite").parquet(os.path.join(root, "classified"))
    classified = spark.read.parquet(os.path.join(root, "classified"))
    classified.where(~F.col("valid")).write.mode("overwrite").parquet(os.path.join(root, "audit"))
    return classified


# ---------------------------------------------------------------- queries


def land_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "bronze")
    manifest = bronze.land_raw(read_sales(spark, folder), root)
    return bronze.manifest_frame(spark, manifest)


def discover_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "bronze")
    bronze.land_raw(read_sales(spark, folder), root)
    return bronze.discover_schema(spark, root)


def bronze_to_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The gate report of a silver run; the job itself fails when a rule fails."""
    root = run_folder(spark, "silver")
    try:
        rows = bronze_to_silver(read_sales(spark, folder), root)
    except QualityGateError as failure:
        rows = failure.report
    return spark.createDataFrame(
        [(r["table_name"], r["rule"], r["violations"], r["passed"]) for r in rows],
        "table_name string, rule string, violations bigint, passed boolean",
    )


def silver_to_gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "gold")
    silver_root = os.path.join(root, "silver")
    write_valid_silver(quality.typed_sales(read_sales(spark, folder)), silver_root)
    counts = silver_to_gold(spark, silver_root, os.path.join(root, "gold"))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def sales_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    statuses = sales_refresh(spark, read_sales(spark, folder), run_folder(spark, "refresh"))
    return spark.createDataFrame(statuses, "stage string, status string")


def sales_refresh_quarantined_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = sales_refresh_quarantined(spark, read_sales(spark, folder), run_folder(spark, "refresh"))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_valid bigint, rows_rejected bigint")


def load_warehouse_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the gold tables of a quarantined silver run into the warehouse.

    When a value is too long the load fails before any table is touched; the
    result then lists no loaded table.
    """
    root = run_folder(spark, "warehouse")
    silver_root, gold_root = os.path.join(root, "silver"), os.path.join(root, "gold")
    write_valid_silver(quality.typed_sales(read_sales(spark, folder)), silver_root)
    silver_to_gold(spark, silver_root, gold_root)
    database = "dw_" + os.path.basename(root).replace("-", "_")
    try:
        loaded = warehouse.load_warehouse(spark, read_gold(spark, gold_root), database, os.path.join(root, "dw"))
    except warehouse.WarehouseLoadError:
        loaded = []
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def warehouse_load_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table and outcome of a warehouse load that sets aside the rows breaking a length, key or reference."""
    root = run_folder(spark, "warehouse")
    silver_root, gold_root = os.path.join(root, "silver"), os.path.join(root, "gold")
    write_valid_silver(quality.typed_sales(read_sales(spark, folder)), silver_root)
    silver_to_gold(spark, silver_root, gold_root)
    database = "dw_" + os.path.basename(root).replace("-", "_")
    report = warehouse.load_with_keys(spark, read_gold(spark, gold_root), database, os.path.join(root, "dw"), os.path.join(root, "audit"))
    return spark.createDataFrame(report, "table_name string, outcome string, rows bigint")


def warehouse_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_sales(spark, folder)
    gold = {
        "dim_cliente": star.dim_customer(raw["clientes"]),
        "dim_producto": star.dim_product(raw["catalogo"]),
        "fact_pedidos": star.fact_orders_from_raw(raw["pedidos"]),
    }
    return warehouse.length_violations(gold)
