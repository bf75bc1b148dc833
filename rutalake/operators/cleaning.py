"""Typing and cleaning of the raw sales tables.

Rows are typed first and deduplicated after, so two spellings of one value
(an order time written with a space and with ``T``) collapse to one row.
Text columns keep their exact text: no trimming or case change, because a
padded or lower-case code is a different code downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rutalake.functions.parsing import is_number_text, parse_number, parse_timestamp

# Flag carried through deduplication: the amount text was given but is not a number.
NON_NUMERIC_FLAG = "_non_numeric_amount"


def type_customers(raw: DataFrame) -> DataFrame:
    """Customers stay text."""
    return raw.select("id_cliente", "nombre", "zona", "tipo_cliente")


def type_products(raw: DataFrame) -> DataFrame:
    """Products with ``precio`` parsed to double (non-numbers become NULL)."""
    return raw.select(
        "id_producto", "categoria", parse_number("precio").alias("precio"), "tipo_entrega"
    )


def type_orders(raw: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Orders with ``fecha`` as ``timestamp_ntz`` and ``monto`` as double.

    With ``keep_flag`` a boolean column :data:`NON_NUMERIC_FLAG` records,
    before the cast erases it, whether the amount text was not a number.
    """
    cols: list[Column | str] = [
        "id_pedido",
        "id_cliente",
        "id_producto",
        parse_timestamp("fecha").alias("fecha"),
        parse_number("monto").alias("monto"),
        "estado",
    ]
    if keep_flag:
        flag = F.col("monto").isNotNull() & ~is_number_text("monto")
        cols.append(flag.alias(NON_NUMERIC_FLAG))
    return raw.select(*cols)


def dedup_rows(df: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Collapse rows equal in every column; NULLs compare equal.

    Columns named in ``flags`` are not part of the comparison: they are
    or-ed over the collapsed rows, so evidence from any copy survives.
    """
    if not flags:
        return df.dropDuplicates()
    keys = [c for c in df.columns if c not in flags]
    return df.groupBy(*keys).agg(*[F.max(F.col(f)).alias(f) for f in flags])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns hold a NULL."""
    return df.dropna(subset=list(keys))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def calendar_parts(df: DataFrame, ts: str = "fecha") -> DataFrame:
    """Add year, month, day, hour and weekday (Sunday = 1 .. Saturday = 7)."""
    c = F.col(ts)
    return df.withColumns({
        "anio": F.year(c),
        "mes": F.month(c),
        "dia": F.dayofmonth(c),
        "hora": F.hour(c),
        "dia_semana": F.dayofweek(c),
    })
