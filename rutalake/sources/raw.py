"""Readers for the raw tables of the two data flows.

Each table lives as Parquet under one folder (``<folder>/<name>.parquet``).
Reading selects the contract columns by name, so a scan reads only the
columns a plan needs once Catalyst has pruned it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rutalake import contracts as C

RAW_SCHEMAS = {
    "clientes": C.CLIENTES_RAW,
    "catalogo": C.CATALOGO_RAW,
    "pedidos": C.PEDIDOS_RAW,
    "entregas": C.ENTREGAS,
    "sensores": C.SENSORES,
    "lotes_iot": C.LOTES_IOT,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table and project it onto its contract columns."""
    df = spark.read.parquet(table_path(folder, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sales(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw sales tables keyed by name."""
    return {n: read_raw(spark, folder, n) for n in ("clientes", "catalogo", "pedidos")}
