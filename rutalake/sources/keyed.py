"""Tables laid out for lookups by key.

Every file holds a range of keys in order, with a Bloom filter and short
pages.  A lookup of a few keys then skips the files and pages that can't hold
them instead of scanning the table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a lookup names in its filter; with more of them it becomes a join.
NAMED_KEYS = 1000
#: Rows of a page, the least that a lookup reads.
PAGE_ROWS = 1000
#: Keys that Parquet filters compare one by one; longer lists are only compared by their ends.
_FILTER_KEYS = 10


def write_keyed(df: DataFrame, path: str, key: str) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``, laid out for lookups by ``key``."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").options(**{
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.page.row.count.limit": str(PAGE_ROWS),
    }).parquet(path)


def fetch(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in the column of that name of ``ids``.

    A row comes once however often its key is asked for; NULL and unknown
    keys find nothing.  At most ``NAMED_KEYS`` keys are read to the driver
    and pushed into the scan.
    """
    asked = ids.select(key).where(F.col(key).isNotNull())
    few = [row[0] for row in asked.distinct().limit(NAMED_KEYS + 1).collect()]
    if len(few) > NAMED_KEYS:
        return table.join(asked, key, "left_semi").select(*table.columns)
    groups = [F.col(key).isin(few[at:at + _FILTER_KEYS]) for at in range(0, len(few), _FILTER_KEYS)]
    return table.where(reduce(or_, groups, F.lit(False)))
