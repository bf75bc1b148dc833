"""The bronze area: raw sales tables landed as headered CSV folders.

Values are landed as exact text.  The CSV dialect doubles quotes inside
values, keeps surrounding spaces, writes NULL as an empty field and the empty
string as ``""``; reading back with :data:`READ_OPTIONS` tells the two apart
again.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rutalake.session import file_system
from rutalake.sources import csv_records

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is NULL; a quoted empty field is the empty string.
# The NUL character stands for "no NULL marker", so no real text reads as NULL.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\u0000",
    "multiLine": "true",
}

#: Bytes of a CSV file that one task reads at most: a split of Spark's default size.
LARGE_FILE = 128 << 20

SALES_TABLE_NAMES = ("clientes", "catalogo", "pedidos")


class LandingError(RuntimeError):
    """Raised when the bronze root is missing or an input table is absent."""


def table_folder(root: str, table: str) -> str:
    return os.path.join(root, "sales", table)


@dataclass
class Landed:
    table_name: str
    rows: int | None
    columns: int | None


def land_raw(tables: Mapping[str, DataFrame | None], root: str | None) -> list[Landed]:
    """Write each table as UTF-8 CSV with a header to ``<root>/sales/<table>/``.

    Earlier landings are replaced.  The row count is taken from the source
    with a column-free scan.  A table given as ``None`` is reported with NULL
    counts and is not written.
    """
    if not root:
        raise LandingError("a bronze root folder is required")
    manifest = []
    for name, df in tables.items():
        if df is None:
            manifest.append(Landed(name, None, None))
            continue
        text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        text.write.mode("overwrite").options(**WRITE_OPTIONS).csv(table_folder(root, name))
        manifest.append(Landed(name, df.count(), len(df.columns)))
    return manifest


def add_files(df: DataFrame, root: str, table: str) -> None:
    """Add the rows as further CSV files beside the table's earlier ones."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("append").options(**WRITE_OPTIONS).csv(table_folder(root, table))


def _land_as_it_is(spark: SparkSession, export: str, landed: str) -> None:
    """Write the records of the CSV files at ``export`` as part files, each with the header that the records came with."""
    records = csv_records.read_records(spark, export)
    groups: dict[str, list[csv_records.Header]] = {}
    for header in csv_records.headers(records):
        groups.setdefault(header.record, []).append(header)
    mode = "overwrite"
    for text, files in groups.items():
        heads = spark.createDataFrame([(h.file, h.number) for h in files], "file string, header long")
        rows = records.join(heads, "file").where(F.col("number") > F.col("header")).select("record")
        # The lower 33 bits number the rows of a partition, and each partition becomes a file.
        first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        headed = rows.withColumn("first", first).select(F.explode(
            F.when(F.col("first"), F.array(F.lit(text), "record")).otherwise(F.array("record"))).alias("value"))
        headed.unionAll(spark.createDataFrame([(text,)], "value string").coalesce(1)).write.mode(mode).text(landed)
        mode = "append"


def land_files(spark: SparkSession, exports: str, root: str | None,
               tables: Sequence[str] = SALES_TABLE_NAMES) -> list[tuple[str, bool, int]]:
    """Land the daily files ``<exports>/<table>.csv``; returns (table, found, rows in bronze afterwards).

    A file found replaces the table's earlier landing.  Its header and
    records stay as they are, names that repeat or are empty and values
    beyond the header's columns included.  One large file is read and written
    by many tasks.  A missing file leaves the earlier landing as it was.
    Columns are not checked against any contract.
    """
    if not root:
        raise LandingError("a bronze root folder is required")

    def exists(path: str) -> bool:
        files, hadoop_path = file_system(spark, path)
        return files.exists(hadoop_path)

    report = []
    for name in tables:
        export, landed = os.path.join(exports, f"{name}.csv"), table_folder(root, name)
        found = exists(export)
        if found:
            _land_as_it_is(spark, export, landed)
        rows = spark.read.options(**READ_OPTIONS).csv(landed).count() if exists(landed) else 0
        report.append((name, found, rows))
    return report


def manifest_frame(spark: SparkSession, manifest: Sequence[Landed]) -> DataFrame:
    return spark.createDataFrame(
        [(m.table_name, m.rows, m.columns) for m in manifest],
        "table_name string, rows bigint, columns int",
    )


def _data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """CSV part files of a folder and their sizes (file listing only; no data is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((status.getPath().toString(), status.getLen()))
    return sorted(out)


def _headers(spark: SparkSession, files: list[str]) -> list[tuple[str, str]]:
    """Each file with its first line, read in one job; files without any line are left out."""
    if not files:
        return []
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(files).select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return sorted((row.file, row.header) for row in first.collect())


def read_by_header(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read every CSV file of ``folder`` as text, mapping columns by header name.

    Files are grouped by their header line; each group is read in one scan
    with its own column order.  Extra columns are dropped and a column absent
    from a file's header is NULL.  Such a scan reads a file in one task, so
    files above ``LARGE_FILE`` bytes are cut into records by many.
    """
    files = _data_files(spark, folder)
    large = [file for file, size in files if size > LARGE_FILE]
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in _headers(spark, [file for file, size in files if size <= LARGE_FILE]):
        groups.setdefault(tuple(next(csv.reader([header]))), []).append(file)
    parts = []
    for header, group in groups.items():
        # Columns go by place, because names can repeat or be empty.
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        df = spark.read.options(**READ_OPTIONS).schema(schema).csv(group)
        parts.append(df.select(*[
            (F.col(f"_{header.index(c)}") if c in header else F.lit(None).cast("string")).alias(c) for c in columns
        ]))
    text = StructType([StructField(c, StringType()) for c in columns])
    if large:
        parts.append(read_csv(spark, large, text))
    if not parts:
        return spark.createDataFrame([], text)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Scan headered CSV files with many tasks, large single files included.

    Columns are found by header name: an absent one is NULL and others are
    left out.  A value that does not fit its type in ``schema`` becomes NULL
    instead of failing.
    """
    records = csv_records.read_records(spark, path)
    groups: dict[tuple[str, ...], list[csv_records.Header]] = {}
    for header in csv_records.headers(records):
        groups.setdefault(header.names, []).append(header)
    rows = spark.createDataFrame([], schema)
    for names, files in groups.items():
        heads = spark.createDataFrame([(h.file, h.number) for h in files], "file string, header long")
        own = csv_records.parse_records(records.join(heads, "file").where(F.col("number") > F.col("header")), len(names))
        rows = rows.unionAll(own.select(*[
            (F.col("values")[names.index(f.name)] if f.name in names else F.lit(None).cast("string")).try_cast(f.dataType).alias(f.name)
            for f in schema.fields]))
    return rows


def read_landed_sales(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three landed sales tables as text, mapped to their contract columns."""
    from rutalake.sources.raw import RAW_SCHEMAS

    return {
        name: read_by_header(spark, table_folder(root, name), [f.name for f in RAW_SCHEMAS[name].fields])
        for name in SALES_TABLE_NAMES
    }


_TYPE_NAMES = {IntegerType: "int", LongType: "bigint", DoubleType: "double"}


def _type_name(dt) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    simple = dt.simpleString()
    if simple.startswith("decimal"):
        return "double"
    if simple.startswith(("timestamp", "date")):
        return "timestamp"
    return "string"


def discover_schema(spark: SparkSession, root: str, tables: Sequence[str] = SALES_TABLE_NAMES) -> DataFrame:
    """Column names and inferred types of each landed folder, examining every row."""
    rows = []
    for name in tables:
        schema = (
            spark.read.options(**READ_OPTIONS)
            .option("inferSchema", "true").option("samplingRatio", "1.0")
            .csv(table_folder(root, name)).schema
        )
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name, pos, field.name, _type_name(field.dataType)))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
