"""Read large CSV files with many tasks, also where values hold line breaks.

Spark splits a text file at any line, but a line can lie within a quoted
value.  A line with an odd number of quotes begins or ends such a value.  So
the lines are numbered in blocks, parts of a split, and the quotes and records
of the blocks before it, which is one small row a block, tell where a block's
records start.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lines of a block number at most 2 to this power, so a task never has to sort a whole split.
_BLOCK_BITS = 14
_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "multiLine": "true", "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Rows (file, number, record): the text of each record of the CSV files at ``path``.

    A file's header is its record 1, and empty lines are left out, so numbers
    can have gaps.  Records end at a line feed, with or without a carriage
    return before it.
    """
    block = F.struct(F.col("_metadata.file_block_start").alias("start"), F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS).alias("part"))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), block.alias("block"), F.monotonically_increasing_id().alias("line"), "value",
        ((F.length("value") - F.length(F.translate("value", '"', ""))) % 2).alias("odd"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    placed = lines.withColumn("open", before)
    # Whether a block begins within a value decides which of its lines start a record.
    blocks = placed.groupBy("file", "block").agg(
        (F.sum("odd") % 2).alias("turns"), F.count_if(F.col("open") == 0).alias("starts"), F.count_if(F.col("open") == 1).alias("others"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("inside", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("inside") == 0, F.col("starts")).otherwise(F.col("others"))
    carried = carried.select(F.col("file").alias("of_file"), F.col("block").alias("of_block"), "inside",
                             F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("first"))
    begins = (F.col("open") == F.col("inside")).cast("long")
    numbered = placed.join(carried, (F.col("file") == F.col("of_file")) & (F.col("block") == F.col("of_block"))).withColumn(
        "number", F.col("first") + F.sum(begins).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Most records are one line; only the others, and those at the end of a block, are put together.
    whole = (F.col("open") == F.col("inside")) & (F.col("odd") == 0)
    single = numbered.where(whole).select("file", "number", F.col("value").alias("record"))
    parts = numbered.where(~whole).groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    joined = parts.select("file", "number", F.array_join("lines.value", "\n").alias("record"))
    return single.unionAll(joined).withColumn("record", F.regexp_replace("record", "\r$", "")).where("record <> ''")


@dataclass(frozen=True)
class Header:
    file: str
    number: int
    record: str

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(next(csv.reader([self.record])))


def headers(records: DataFrame) -> list[Header]:
    """The first record of every file."""
    first = records.groupBy("file").agg(F.min(F.struct("number", "record")).alias("first")).collect()
    return [Header(row.file, row.first.number, row.first.record.removeprefix("\ufeff")) for row in sorted(first)]


def parse_records(records: DataFrame, width: int) -> DataFrame:
    """``records`` with ``values``: an array of the first ``width`` values of each; NULL where a record has fewer."""
    names = [f"_{place}" for place in range(width)]
    parsed = F.from_csv("record", ", ".join(f"{name} string" for name in names), _OPTIONS)
    return records.withColumn("values", parsed).withColumn("values", F.array(*(F.col("values").getField(name) for name in names)))
