"""Money arithmetic: amounts are summed as exact decimals of cents.

Summing doubles depends on the order in which partitions meet; rounding each
amount to cents first and adding decimals gives the same total on any
cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(28,2)"


def cents(c: Column | str) -> Column:
    """Round an amount half up to cents as ``decimal(28,2)`` (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(CENTS)


def revenue(c: Column | str = "monto") -> Column:
    """Sum of amounts rounded to cents, typed ``decimal(28,2)``.

    NULL amounts add nothing; a group with only NULL amounts gives NULL.
    """
    return F.sum(cents(c)).cast("decimal(28,2)")
