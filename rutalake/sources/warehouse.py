"""Warehouse load: typed catalog tables filled from the gold Parquet tables.

The four tables are dropped (fact first) and recreated with declared types,
then loaded by column name, dimensions first.  Text lengths are checked for
every value before anything is dropped or loaded, so an over-length value
fails the load with the table and column named and leaves the warehouse as
it was.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rutalake import contracts as C
from rutalake.session import run_folder, stage

# Declared column types of the warehouse tables.
WAREHOUSE_DDL = {
    "dim_cliente": [
        ("id_cliente", "VARCHAR(10)"), ("nombre", "VARCHAR(100)"), ("zona", "VARCHAR(50)"),
        ("tipo_cliente", "VARCHAR(50)"),
    ],
    "dim_producto": [
        ("id_producto", "VARCHAR(10)"), ("categoria", "VARCHAR(50)"), ("precio", "DOUBLE"),
        ("tipo_entrega", "VARCHAR(50)"),
    ],
    "dim_tiempo": [
        ("fecha", "TIMESTAMP_NTZ"), ("anio", "INT"), ("mes", "INT"), ("dia", "INT"), ("hora", "INT"),
        ("dia_semana", "INT"),
    ],
    "fact_pedidos": [
        ("id_pedido", "VARCHAR(10)"), ("id_cliente", "VARCHAR(10)"), ("id_producto", "VARCHAR(10)"),
        ("fecha", "TIMESTAMP_NTZ"), ("monto", "DOUBLE"), ("estado", "VARCHAR(50)"),
    ],
}
DROP_ORDER = ("fact_pedidos", "dim_cliente", "dim_producto", "dim_tiempo")
LOAD_ORDER = ("dim_cliente", "dim_producto", "dim_tiempo", "fact_pedidos")


# Primary keys, and the dimension that each key column of the fact refers to.
PRIMARY_KEYS = {"dim_cliente": "id_cliente", "dim_producto": "id_producto", "dim_tiempo": "fecha", "fact_pedidos": "id_pedido"}
REFERENCES = {"id_cliente": "dim_cliente", "id_producto": "dim_producto", "fecha": "dim_tiempo"}


class WarehouseLoadError(RuntimeError):
    """A gold value does not fit its warehouse column; nothing was loaded."""


def length_violations(tables: Mapping[str, DataFrame],
                      limits: Mapping[str, Mapping[str, int]] = C.WAREHOUSE_LIMITS) -> DataFrame:
    """Text values longer than their column allows, with length and row count.

    Length counts Unicode code points as stored.  Each table's limited
    columns are unpivoted and filtered in one pass; only offending values
    are grouped.
    """
    parts = []
    for table, cols in limits.items():
        if table not in tables:
            continue
        df = tables[table]
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(n).alias("limit"))
            for c, n in cols.items()
        ])
        long = (
            df.select(F.explode(cells).alias("c")).select("c.*")
            .where(F.col("value").isNotNull() & (F.char_length("value") > F.col("limit")))
        )
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "column_name", "value",
            F.char_length("value").cast("int").alias("length"), "rows",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _recreate_tables(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for table in DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    for table in LOAD_ORDER:
        cols = ", ".join(f"{c} {t}" for c, t in WAREHOUSE_DDL[table])
        spark.sql(
            f"CREATE TABLE {database}.{table} ({cols}) USING parquet "
            f"LOCATION '{os.path.join(location, table)}'"
        )


def load_warehouse(spark: SparkSession, gold: Mapping[str, DataFrame], database: str, location: str) -> list[tuple[str, int]]:
    """Recreate and load the four warehouse tables; returns (table, rows loaded).

    Raises :class:`WarehouseLoadError` before touching any table when a text
    value is longer than its declared column.
    """
    offending = (
        length_violations(gold).groupBy("table_name", "column_name")
        .agg(F.max("length").alias("longest")).orderBy("table_name", "column_name").collect()
    )
    if offending:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} (up to {r['longest']} characters)" for r in offending)
        raise WarehouseLoadError(f"text longer than the warehouse allows in {names}; nothing was loaded")

    _recreate_tables(spark, database, location)
    loaded = []
    for table in LOAD_ORDER:
        df = gold[table]
        names = [c for c, _ in WAREHOUSE_DDL[table]]
        df.select(*names).write.insertInto(f"{database}.{table}")
        loaded.append((table, spark.table(f"{database}.{table}").count()))
    return loaded


def load_with_keys(spark: SparkSession, gold: Mapping[str, DataFrame], database: str, location: str,
                   audit_root: str) -> list[tuple[str, str, int]]:
    """Load the four tables so that lengths, primary keys and references hold; returns (table, outcome, rows).

    A row's outcome is the first that applies: ``too_long`` (a text over its
    length), ``broken_reference`` (a fact key that its dimension did not
    load), ``repeated_key`` (another row with its key is loaded) or
    ``loaded``.  All others go to ``<audit_root>/<table>`` with their outcome.
    Gold tables have no NULL primary keys; NULL references are allowed.
    """
    folder = run_folder(spark, "warehouse-keys")
    _recreate_tables(spark, database, location)
    report = []
    for table in LOAD_ORDER:
        names, key = [c for c, _ in WAREHOUSE_DDL[table]], PRIMARY_KEYS[table]
        rows, broken = gold[table].select(*names), F.lit(False)
        for column, dimension in REFERENCES.items() if table == "fact_pedidos" else ():
            known = spark.table(f"{database}.{dimension}").select(F.col(column).alias(f"_{column}"))
            rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
            broken = broken | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
        too_long = reduce(or_, (F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in C.WAREHOUSE_LIMITS.get(table, {}).items()), F.lit(False))
        checked = stage(rows.select(
            *names, F.when(too_long, "too_long").when(broken, "broken_reference").alias("outcome"),
            F.monotonically_increasing_id().alias("_row")), f"{table}-checked", folder)
        # Joined back by row, so that a key with very many rows is spread.
        first = checked.where("outcome is null").groupBy(key).agg(F.min("_row").alias("_first")).select("_first")
        unique = F.when(F.col("_first").isNotNull(), "loaded").otherwise("repeated_key")
        judged = stage(checked.join(first, F.col("_row") == F.col("_first"), "left").select(
            *names, F.coalesce("outcome", unique).alias("outcome")), table, folder)
        judged.where("outcome = 'loaded'").select(*names).write.insertInto(f"{database}.{table}")
        judged.where("outcome <> 'loaded'").write.mode("overwrite").parquet(os.path.join(audit_root, table))
        report += [(table, r["outcome"], r["count"]) for r in judged.groupBy("outcome").count().collect()]
    return report
