"""Data-quality rules, reports, the quality gate and quarantine.

Every check is one aggregate over its table.  Reports are small (one row
per rule or per offending value) and are the only results that reach the
Spark driver; the rows themselves stay distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rutalake import contracts as C
from rutalake.functions.parsing import is_number_text
from rutalake.operators.cleaning import (
    NON_NUMERIC_FLAG,
    dedup_rows,
    type_customers,
    type_orders,
    type_products,
)

REPORT_COLUMNS = ("table_name", "rule", "violations", "passed")


class QualityGateError(RuntimeError):
    """Raised when a table breaks a rule of the quality gate.

    ``report`` holds the full rule report as a list of rows.
    """

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


# ---------------------------------------------------------------- typing


def typed_sales(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Type and deduplicate the three sales tables.

    Orders carry :data:`NON_NUMERIC_FLAG` so rules can still see amounts
    that were given as text but were not numbers.
    """
    return {
        "clientes": dedup_rows(type_customers(raw["clientes"])),
        "catalogo": dedup_rows(type_products(raw["catalogo"])),
        "pedidos": typed_orders(raw["pedidos"]),
    }


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed, deduplicated orders carrying :data:`NON_NUMERIC_FLAG`."""
    return dedup_rows(type_orders(raw_orders, keep_flag=True), flags=[NON_NUMERIC_FLAG])


# ---------------------------------------------------------------- row rules

# Row-level rule names used by quarantine, in reporting order.
QUARANTINE_RULES = ("null_key", "non_positive_amount", "non_numeric_amount")
# Names the same rules carry in the refresh audit table.
AUDIT_RULES = ("key_not_null", "positive_amount", "numeric_amount")


def row_rules(table: str, df: DataFrame, names: Sequence[str] = QUARANTINE_RULES) -> list[tuple[str, Column]]:
    """(name, broken) pairs for one typed, deduplicated sales table."""
    key = {"clientes": "id_cliente", "catalogo": "id_producto", "pedidos": "id_pedido"}[table]
    rules = [(names[0], F.col(key).isNull())]
    if table == "pedidos":
        rules.append((names[1], F.coalesce(F.col("monto") <= 0, F.lit(False))))
        rules.append((names[2], F.coalesce(F.col(NON_NUMERIC_FLAG), F.lit(False))))
    return rules


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons`` (names of broken rules, in order) and ``valid``."""
    reasons = F.filter(
        F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]), lambda x: x.isNotNull()
    )
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reasons``) under ``rules`` of (name, broken)."""
    checked = with_reasons(df, rules)
    return checked.where("valid").drop("reasons", "valid"), checked.where(~F.col("valid")).drop("valid")


def quarantine(table: str, typed: DataFrame, names: Sequence[str] = QUARANTINE_RULES) -> DataFrame:
    """Typed rows of ``table`` with their broken rules and a ``valid`` flag."""
    return with_reasons(typed, row_rules(table, typed, names))


def quarantine_report(typed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per deduplicated sales row: table, key text, reasons, valid."""
    parts = []
    for contract in C.SALES_TABLES:
        q = quarantine(contract.name, typed[contract.name])
        parts.append(q.select(
            F.lit(contract.name).alias("table_name"),
            F.col(contract.key).alias("row_key"),
            "reasons",
            "valid",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_rows(table: str, typed: DataFrame) -> DataFrame:
    """Rows of a typed sales table that break no row rule, contract columns only."""
    contract = {c.name: c for c in C.SALES_TABLES}[table]
    q = quarantine(table, typed)
    return q.where("valid").select(*contract.columns)


# ---------------------------------------------------------------- gate


def not_empty() -> Column:
    """Aggregate: 1 when the table has no rows, else 0."""
    return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long")


def key_not_null(key: str) -> Column:
    """Aggregate: rows whose key is NULL."""
    return F.count_if(F.col(key).isNull()).cast("long")


def positive(column: str) -> Column:
    """Aggregate: rows whose value is <= 0 (NULL passes)."""
    return F.count_if(F.col(column) <= 0).cast("long")


def gate_report(typed: Mapping[str, DataFrame]) -> DataFrame:
    """Rule report of the quality gate, in table and rule order.

    Rules per table: ``not_empty`` (1 when the table has no rows),
    ``key_not_null`` (rows with a NULL key) and, for orders,
    ``positive_amount`` (rows whose amount is <= 0; NULL passes).  Each table
    is one aggregate; the three are unioned into one small result.
    """
    parts = []
    for order, contract in enumerate(C.SALES_TABLES):
        df = typed[contract.name]
        aggs = [not_empty().alias("not_empty"), key_not_null(contract.key).alias("key_not_null")]
        rules = ["not_empty", "key_not_null"]
        if contract.name == "pedidos":
            aggs.append(positive("monto").alias("positive_amount"))
            rules.append("positive_amount")
        wide = df.agg(*aggs)
        long = wide.unpivot([], rules, "rule", "violations")
        long = long.withColumn("table_name", F.lit(contract.name))
        long = long.withColumn("_t", F.lit(order)).withColumn(
            "_r", F.array_position(F.array(*[F.lit(r) for r in rules]), F.col("rule"))
        )
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_t", "_r").select(
        "table_name", "rule", "violations", (F.col("violations") == 0).alias("passed")
    )


@dataclass
class GateResult:
    rows: list
    passed: bool

    def failures(self) -> list:
        return [r for r in self.rows if not r["passed"]]


def run_gate(typed: Mapping[str, DataFrame]) -> GateResult:
    """Evaluate the gate; the report is small and comes back to the Spark driver."""
    rows = gate_report(typed).collect()
    return GateResult(rows, all(r["passed"] for r in rows))


# ---------------------------------------------------------------- checks


_KEYS = {"clientes": "id_cliente", "catalogo": "id_producto", "pedidos": "id_pedido"}


def check_key_unique(typed: Mapping[str, DataFrame]) -> DataFrame:
    """Key values found on two or more deduplicated rows, per sales table."""
    parts = []
    for name in ("clientes", "catalogo", "pedidos"):
        key = _KEYS[name]
        parts.append(
            typed[name].where(F.col(key).isNotNull()).groupBy(key).count()
            .where("count > 1")
            .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                    F.col("count").alias("rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child values that match no parent value, with the child rows carrying each.

    The child side is aggregated to (value, rows) before the anti join, so a
    hot value costs one partial-aggregate row per task instead of skewing the
    join.
    """
    counted = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).count()
    parents = parent.where(F.col(parent_column).isNotNull()).select(
        F.col(parent_column).alias("key_value")
    ).distinct()
    return counted.join(parents, "key_value", "left_anti").withColumnRenamed("count", "rows")


def check_foreign_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan references of orders, deliveries and readings, over the tables as given."""
    parts = []
    for contract in (C.ORDER, C.DELIVERY, C.READING):
        for fk in contract.foreign_keys:
            parts.append(
                orphans(raw[contract.name], fk.column, raw[fk.parent], fk.parent_column)
                .select(F.lit(fk.relation(contract.name)).alias("relation"), "key_value", "rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_numeric_amounts(raw_orders: DataFrame, column: str = "monto") -> DataFrame:
    """Distinct amount texts that are given but are not numbers, with their rows."""
    c = F.col(column)
    return (
        raw_orders.where(c.isNotNull() & ~is_number_text(c))
        .groupBy(c.alias("monto_text")).count()
        .withColumnRenamed("count", "rows")
    )


# ---------------------------------------------------------------- profile

_BLANK = r"(?U)^\s*$"


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts, distinct values and longest text per column.

    Each table is unpivoted to (column, value) pairs and counted per pair
    first, so the distinct count is an ordinary two-step aggregate whose
    first step combines map-side, whatever the skew of a column.
    """
    parts = []
    for name, df in tables.items():
        text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
        pairs = F.array(*[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.name in text_cols).alias("is_text"),
                F.col(f.name).cast("string").alias("value"),
            )
            for i, f in enumerate(df.schema.fields)
        ])
        cells = df.select(F.explode(pairs).alias("c")).select("c.*")
        per_value = cells.groupBy("pos", "column_name", "is_text", "value").count()
        prof = per_value.groupBy("pos", "column_name", "is_text").agg(
            F.sum("count").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(
                F.sum(F.when(F.col("is_text") & F.col("value").rlike(_BLANK), F.col("count"))), F.lit(0)
            ).cast("long").alias("blanks"),
            F.count("value").cast("long").alias("distinct_values"),
            F.max(F.when(F.col("is_text"), F.char_length("value"))).cast("int").alias("max_length"),
        )
        # A table without rows still reports its columns.
        columns = df.sparkSession.createDataFrame(
            [(i, f.name) for i, f in enumerate(df.schema.fields)], "pos int, column_name string"
        )
        prof = (
            columns.join(prof.drop("column_name"), "pos", "left")
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
                F.coalesce("blanks", F.lit(0)).cast("long").alias("blanks"),
                F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                "max_length",
            )
        )
        parts.append(prof)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- full report


def data_quality_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every quality rule over the sales, delivery and sensor tables, never failing.

    Sales tables are typed and deduplicated first; deliveries and readings are
    taken as given.  The row rules of a table share one aggregate; key
    conflicts, orphan references and non-numeric amounts each come from one
    aggregate over their check's result.  A rule without findings reports 0.
    """
    typed = typed_sales(raw)
    spark = raw["clientes"].sparkSession
    rules = []
    for name in ("clientes", "catalogo", "pedidos", "entregas", "sensores"):
        rules.append((name, "not_empty"))
        if name in _KEYS:
            rules += [(name, "key_not_null"), (name, "key_unique")]
        if name == "pedidos":
            rules += [(name, "positive_amount"), (name, "numeric_amount")]
    relations = {}
    for contract in (C.ORDER, C.DELIVERY, C.READING):
        for fk in contract.foreign_keys:
            rule = f"foreign_key:{fk.parent}.{fk.parent_column}"
            rules.append((contract.name, rule))
            relations[fk.relation(contract.name)] = (contract.name, rule)

    parts = []
    for name in ("clientes", "catalogo", "pedidos", "entregas", "sensores"):
        df = typed.get(name, raw.get(name))
        row_rules = {"not_empty": not_empty()}
        if name in _KEYS:
            row_rules["key_not_null"] = key_not_null(_KEYS[name])
        if name == "pedidos":
            row_rules["positive_amount"] = positive("monto")
        counts = df.agg(*[agg.alias(rule) for rule, agg in row_rules.items()])
        parts.append(counts.unpivot([], list(row_rules), "rule", "violations")
                     .withColumn("table_name", F.lit(name)))
    parts.append(
        check_key_unique(typed).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("key_unique"))
    )
    parts.append(
        check_numeric_amounts(raw["pedidos"]).agg(F.sum("rows").alias("violations"))
        .withColumn("rule", F.lit("numeric_amount")).withColumn("table_name", F.lit("pedidos"))
    )
    relation_names = F.create_map(*[x for rel, (t, r) in relations.items() for x in (F.lit(rel), F.lit(f"{t}|{r}"))])
    fks = check_foreign_keys(raw).groupBy("relation").agg(F.sum("rows").alias("violations"))
    fks = fks.select(F.split(relation_names[F.col("relation")], r"\|").alias("_tr"), "violations")
    parts.append(fks.select(F.col("_tr")[0].alias("table_name"), F.col("_tr")[1].alias("rule"), "violations"))

    found = parts[0].select("table_name", "rule", F.col("violations").cast("long").alias("violations"))
    for p in parts[1:]:
        found = found.unionByName(p.select("table_name", "rule", F.col("violations").cast("long").alias("violations")))
    listed = spark.createDataFrame(rules, "table_name string, rule string")
    out = listed.join(found, ["table_name", "rule"], "left")
    return out.select(
        "table_name", "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )
