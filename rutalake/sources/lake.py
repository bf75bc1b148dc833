"""Silver and gold tables in the lake.

Silver tables are replaced on every run while their schema evolves: new
columns are appended, vanished columns stay as NULL, and a changed type is
refused before anything is written.  Gold tables are plain Parquet
overwrites.  Plain files give no transaction log: a crash in the middle of a
write needs a rerun of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rutalake.session import stage


class SchemaChangeError(RuntimeError):
    """A batch changes the type of an existing column."""


class MergeError(RuntimeError):
    """A batch does not say clearly which row a key should get."""


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when there is none (reads metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    if not any(not status.getPath().getName().startswith(("_", ".")) for status in fs.listStatus(hpath)):
        return None
    return spark.read.format(fmt).load(path).schema


def merged_batch(batch: DataFrame, old: StructType | None) -> DataFrame:
    """The batch projected onto the merged schema (old order, then new columns)."""
    if old is None:
        return batch
    new_types = {f.name: f.dataType for f in batch.schema.fields}
    for f in old.fields:
        if f.name in new_types and new_types[f.name] != f.dataType:
            raise SchemaChangeError(
                f"column {f.name} changes type from {f.dataType.simpleString()} "
                f"to {new_types[f.name].simpleString()}"
            )
    old_names = [f.name for f in old.fields]
    cols = [
        (F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in old.fields
    ]
    cols += [F.col(c) for c in batch.columns if c not in old_names]
    return batch.select(*cols)


def write_evolving(batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the rows of the table at ``path`` with ``batch``, merging schemas.

    Only the old schema is read, never its rows, so the overwrite does not
    read the files it replaces.
    """
    out = merged_batch(batch, existing_schema(batch.sparkSession, path, fmt))
    out.write.format(fmt).mode("overwrite").save(path)


def merge_rows(batch: DataFrame, path: str, key: str) -> None:
    """Merge new and changed rows into the Parquet table at ``path`` by ``key``.

    A batch row replaces the table's row with its key whole, or is added.
    Equal batch rows count once, so merging a batch again changes nothing.  A
    batch with a NULL key, or with different rows for one key, raises
    :class:`MergeError` and leaves the table as it was.  The merged rows are
    complete on shared storage before the table is overwritten.
    """
    table = batch.sparkSession.read.parquet(path)
    new = stage(batch.select(*table.columns).distinct(), "batch")
    unclear = new.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    if not unclear.isEmpty():
        raise MergeError(f"{unclear.count()} values of {key} are NULL or have different rows in the batch")
    merged = stage(table.join(new.select(key), key, "left_anti").select(*table.columns).unionByName(new), "merged")
    write_parquet(merged, path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a Parquet table; ``partition_by`` lays it out for partition pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
