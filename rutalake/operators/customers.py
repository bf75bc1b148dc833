"""One clean record per customer from differently written source rows."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rutalake.session import run_folder, stage


def clean_text(c: str) -> Column:
    """Text in upper case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def customer_master(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per cleaned customer code, with the customer's orders counted.

    Equal source rows count once.  Zone and segment are the most frequent
    cleaned values, at a tie the smallest; ``conflict`` tells that a customer
    has several of either.  Values are counted per customer before they are
    compared, so a customer with very many rows is combined map-side.
    """
    rows = customers.select("id_cliente", "nombre", "zona", "tipo_cliente").distinct().select(
        clean_text("id_cliente").alias("id_cliente"), "nombre", clean_text("zona").alias("zona"),
        clean_text("tipo_cliente").alias("tipo_cliente")).where("id_cliente is not null")
    names = rows.groupBy("id_cliente").agg(F.min("nombre").alias("nombre"), F.count(F.lit(1)).alias("source_rows"))
    cells = rows.select("id_cliente", F.inline(F.array(*(
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ("zona", "tipo_cliente"))))).where("value is not null")
    counted = cells.groupBy("id_cliente", "field", "value").agg(F.struct((-F.count(F.lit(1))).alias("n"), "value").alias("best"))

    def of(field: str, value: str) -> Column:
        return F.when(F.col("field") == field, F.col(value))

    chosen = counted.groupBy("id_cliente").agg(
        F.min(of("zona", "best"))["value"].alias("zona"), F.min(of("tipo_cliente", "best"))["value"].alias("tipo_cliente"),
        (F.greatest(F.count(of("zona", "value")), F.count(of("tipo_cliente", "value"))) > 1).alias("conflict"))
    placed = orders.groupBy(clean_text("id_cliente").alias("id_cliente")).agg(F.count(F.lit(1)).alias("orders"))
    return names.join(chosen, "id_cliente", "left").join(placed, "id_cliente", "left").select(
        "id_cliente", "nombre", "zona", "tipo_cliente", "source_rows",
        F.coalesce("conflict", F.lit(False)).alias("conflict"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


@cache
def _accented() -> tuple[str, str]:
    """All characters that are one letter with accents, and their letters."""
    found = {}
    for character in map(chr, range(128, sys.maxunicode + 1)):
        base = [c for c in unicodedata.normalize("NFD", character) if not unicodedata.category(c).startswith("M")]
        if len(base) == 1 and base[0] != character:
            found[character] = base[0]
    return "".join(found), "".join(found.values())


def compared_name(c: str) -> Column:
    """A name's letters and digits alone, in lower case and without accents; NULL if it has none."""
    plain = F.translate(F.lower(F.translate(c, *_accented())), *_accented())
    return F.nullif(F.regexp_replace(plain, r"[^\p{L}\p{N}]", ""), F.lit(""))


def near_equal_names(customers: DataFrame) -> DataFrame:
    """Pairs of customer codes with names that differ by one character at most.

    ``customers`` has id_cliente and nombre; a code can have several names,
    and the closest ones count.  Two names one character apart become equal
    when one character is left out of either or both.  So every different name
    is looked up by what is left without each of its characters, and only
    names that share such a rest are compared.
    """
    folder = run_folder(customers.sparkSession, "names")
    named = stage(customers.where("id_cliente is not null").select("id_cliente", compared_name("nombre").alias("name")).where(
        "name is not null").distinct(), "named", folder)
    names = named.select("name").distinct()
    places = F.sequence(F.lit(0), F.length("name"))
    rests = stage(names.select("name", F.explode(F.array_distinct(F.transform(places, lambda at: F.xxhash64(
        F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name"))))))).alias("rest")), "rests", folder)
    near = rests.join(rests.withColumnRenamed("name", "other"), "rest").where("name < other").select("name", "other").distinct().where(
        F.levenshtein("name", "other", 1) == 1)
    both = near.unionAll(near.select("other", "name")).withColumn("distance", F.lit(1)).unionAll(
        names.select("name", F.col("name").alias("other"), F.lit(0).alias("distance")))
    a, b = (named.select(F.col("id_cliente").alias(code), F.col("name").alias(name)) for code, name in (("code_a", "name"), ("code_b", "other")))
    return both.join(a, "name").join(b, "other").where("code_a < code_b").groupBy("code_a", "code_b").agg(F.min("distance").alias("distance"))
