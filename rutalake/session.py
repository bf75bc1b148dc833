"""Session helpers: shared scratch folders, staged tables and lineage cuts.

Jobs that write (bronze landings, silver and gold tables, stream outputs and
their checkpoints) need a folder that every executor can reach.  The cluster
names it in ``spark.checkpoint.dir``; that setting is read from the session.
Only a local session without it gets a fresh temporary folder, which is then
also registered as the checkpoint folder.

Scratch folders made here are removed when the session's JVM ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole documents that a Python step gets at once.
TEXT_ROWS = 2000


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch root of this session.

    The root is ``spark.checkpoint.dir`` when the session (or the Spark
    context) defines it.  A local-mode session without one gets a new
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    folder = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/") if len(folder) > 1 else folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; a cluster job needs a shared folder")
    folder = tempfile.mkdtemp(prefix="rutalake-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return folder


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``, removed when the session's JVM ends."""
    path = f"{shared_folder(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
    files, hadoop_path = file_system(spark, path)
    files.mkdirs(hadoop_path)
    files.deleteOnExit(hadoop_path)
    return path


def stage(df: DataFrame, name: str, folder: str | None = None, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and return the written table.

    Use it where several later steps read one result: the rows are computed
    once, and a lost executor costs a reread instead of a recomputation.
    ``folder`` puts the table in a run folder that the caller already has.
    ``batch_rows`` bounds the rows that Python steps get at once; with
    ``TEXT_ROWS`` whole documents need little memory in each worker.
    """
    spark = df.sparkSession
    path = f"{folder or run_folder(spark, name)}/{name}"
    before = spark.conf.get(_BATCH_KEY, None)
    if batch_rows:
        spark.conf.set(_BATCH_KEY, str(batch_rows))
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if batch_rows and before:
            spark.conf.set(_BATCH_KEY, before)
        elif batch_rows:
            spark.conf.unset(_BATCH_KEY)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/lineage")
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly before work that is heavy per row.

    A few large batch files can arrive as one or two partitions.  The rows go
    to ``spark.sql.shuffle.partitions`` tasks, in batch and in every
    micro-batch of a stream; adaptive execution merges what is too small.
    """
    if df.isStreaming:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance")
