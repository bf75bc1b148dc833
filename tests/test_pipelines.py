"""Bronze landing, schema discovery, silver gate and evolution, gold and warehouse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rutalake.operators import quality
from rutalake.operators.cleaning import type_orders
from rutalake.plans import sales_jobs as J
from rutalake.sources import bronze, lake, warehouse
from rutalake.sources.raw import read_raw, read_sales


def clean_sales(spark):
    """A tiny made-up sales set that passes every rule."""
    clientes = spark.createDataFrame(
        [("CL1", "Tienda Ñandú", "Norte", "Retail"), ("CL2", "Café", " Sur ", None)],
        "id_cliente string, nombre string, zona string, tipo_cliente string")
    catalogo = spark.createDataFrame(
        [("P1", "Hogar", "10.50", "Express"), ("P2", "Ropa", " 7", None)],
        "id_producto string, categoria string, precio string, tipo_entrega string")
    pedidos = spark.createDataFrame(
        [("O1", "CL1", "P1", "2026-01-02 10:00:00", "10.50", "ENTREGADO"),
         ("O1", "CL1", "P1", "2026-01-02T10:00:00", "10.50", "ENTREGADO"),
         ("O2", "CL2", "P9", "not-a-date", None, "EN_RUTA")],
        "id_pedido string, id_cliente string, id_producto string, fecha string, monto string, estado string")
    return {"clientes": clientes, "catalogo": catalogo, "pedidos": pedidos}


def test_land_round_trip_keeps_text_nulls_and_repeats(spark, scratch):
    # Made-up rows with empty text, NULL, padding, quotes, commas and a decomposed accent.
    rows = [("a", None), ("", "x"), (" b ", 'q"uote'), ("c,d", "é"), (None, ""), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    manifest = bronze.land_raw({"t": df}, scratch)
    assert (manifest[0].rows, manifest[0].columns) == (6, 2)
    back = bronze.read_by_header(spark, bronze.table_folder(scratch, "t"), ["k", "v"])
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_land_requires_root(spark):
    with pytest.raises(bronze.LandingError):
        bronze.land_raw({"t": spark.range(1)}, None)


def test_landing_overwrites(spark, scratch):
    bronze.land_raw({"t": spark.range(5).selectExpr("CAST(id AS STRING) AS id")}, scratch)
    bronze.land_raw({"t": spark.range(2).selectExpr("CAST(id AS STRING) AS id")}, scratch)
    assert bronze.read_by_header(spark, bronze.table_folder(scratch, "t"), ["id"]).count() == 2


def test_landed_sales_round_trip(spark, sf001, scratch):
    raw = read_sales(spark, sf001)
    bronze.land_raw(raw, scratch)
    landed = bronze.read_landed_sales(spark, scratch)
    for name, df in raw.items():
        assert landed[name].exceptAll(df).count() == 0 and df.exceptAll(landed[name]).count() == 0


def test_discover_schema_types(spark, sf001, scratch):
    bronze.land_raw(read_sales(spark, sf001), scratch)
    found = {(r["table_name"], r["column_name"]): r["data_type"] for r in bronze.discover_schema(spark, scratch).collect()}
    assert found[("catalogo", "precio")] == "string"
    assert all(t == "string" for (table, _), t in found.items() if table == "pedidos")
    numbers = spark.createDataFrame([("1", "2.5", "2026-01-01 10:00:00", "x")], "a string, b string, c string, d string")
    bronze.land_raw({"clientes": numbers}, scratch)
    typed = {r["column_name"]: r["data_type"] for r in bronze.discover_schema(spark, scratch, ["clientes"]).collect()}
    assert typed == {"a": "int", "b": "double", "c": "timestamp", "d": "string"}


def test_read_by_header_maps_mixed_files(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "pedidos")
    folder = os.path.join(scratch, "pedidos")
    first, rest = raw.limit(100), raw.subtract(raw.limit(100))
    first.coalesce(1).write.options(**bronze.WRITE_OPTIONS).csv(folder)
    # Made-up channel column; the second file has no estado and reversed columns.
    rest.select("monto", "fecha", "id_producto", "id_cliente", "id_pedido", F.lit("web").alias("canal")) \
        .coalesce(1).write.mode("append").options(**bronze.WRITE_OPTIONS).csv(folder)
    back = bronze.read_by_header(spark, folder, raw.columns)
    expected = first.unionByName(rest.withColumn("estado", F.lit(None).cast("string")))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_write_evolving_merges_and_refuses_type_change(spark, scratch):
    path = os.path.join(scratch, "t")
    old = spark.createDataFrame([(1, "a", "x")], "id int, s string, gone string")
    lake.write_evolving(old, path)
    batch = spark.createDataFrame([(2, "b", "new"), (2, "b", "new")], "id int, s string, lote string")
    lake.write_evolving(batch, path)
    back = spark.read.parquet(path)
    assert back.columns == ["id", "s", "gone", "lote"]
    assert sorted(back.collect()) == [(2, "b", None, "new"), (2, "b", None, "new")]
    with pytest.raises(lake.SchemaChangeError):
        lake.write_evolving(spark.createDataFrame([(1.5,)], "id double"), path)
    assert spark.read.parquet(path).count() == 2


def test_gate_fails_on_given_tables_and_leaves_silver(spark, sf001, scratch):
    silver = os.path.join(scratch, "silver")
    J.bronze_to_silver(clean_sales(spark), silver)
    before = spark.read.parquet(os.path.join(silver, "pedidos")).collect()
    with pytest.raises(quality.QualityGateError) as failure:
        J.bronze_to_silver(read_sales(spark, sf001), silver)
    report = {(r["table_name"], r["rule"]): r["violations"] for r in failure.value.report}
    assert report[("clientes", "key_not_null")] > 0 and report[("pedidos", "key_not_null")] > 0
    assert list(report)[:3] == [("clientes", "not_empty"), ("clientes", "key_not_null"), ("catalogo", "not_empty")]
    assert spark.read.parquet(os.path.join(silver, "pedidos")).collect() == before


def test_clean_refresh_reaches_gold(spark, scratch):
    statuses = J.sales_refresh(spark, clean_sales(spark), scratch)
    assert statuses == [("land", "done"), ("discover", "done"), ("silver", "done"), ("gold", "done")]
    gold = J.read_gold(spark, os.path.join(scratch, "gold"))
    assert gold["fact_pedidos"].count() == 2
    assert gold["dim_tiempo"].count() == 1


def test_refresh_stops_at_failed_stage(spark, sf001, scratch):
    J.sales_refresh(spark, clean_sales(spark), scratch)
    statuses = J.sales_refresh(spark, read_sales(spark, sf001), scratch)
    assert statuses == [("land", "done"), ("discover", "done"), ("silver", "failed"), ("gold", "skipped")]
    assert spark.read.parquet(os.path.join(scratch, "gold", "fact_pedidos")).count() == 2
    missing = dict(clean_sales(spark), pedidos=None)
    assert J.sales_refresh(spark, missing, os.path.join(scratch, "other"))[0] == ("land", "failed")


def test_quarantined_refresh_counts(spark, sf001, scratch):
    rows = J.sales_refresh_quarantined(spark, read_sales(spark, sf001), scratch)
    typed = quality.typed_sales(read_sales(spark, sf001))
    for name, rows_in, valid, rejected in rows:
        assert rows_in == valid + rejected == typed[name].count()
    audit = spark.read.parquet(os.path.join(scratch, "audit", "pedidos"))
    assert audit.count() == dict((r[0], r[3]) for r in rows)["pedidos"]
    assert audit.where(F.size("reasons") == 0).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "gold", "fact_pedidos")).count() == dict((r[0], r[2]) for r in rows)["pedidos"]


def test_quarantine_law(spark, sf001):
    typed = quality.typed_sales(read_sales(spark, sf001))
    report = quality.quarantine_report(typed)
    assert report.count() == sum(df.count() for df in typed.values())
    null_amount_orders = typed["pedidos"].where("monto IS NULL AND id_pedido IS NOT NULL AND NOT _non_numeric_amount")
    valid_ids = report.where("table_name = 'pedidos' AND valid").select("row_key")
    assert null_amount_orders.select("id_pedido").exceptAll(valid_ids).count() == 0


def test_warehouse_load_fails_without_loading(spark, sf001, scratch):
    J.write_valid_silver(quality.typed_sales(read_sales(spark, sf001)), os.path.join(scratch, "silver"))
    J.silver_to_gold(spark, os.path.join(scratch, "silver"), os.path.join(scratch, "gold"))
    with pytest.raises(warehouse.WarehouseLoadError) as failure:
        warehouse.load_warehouse(spark, J.read_gold(spark, os.path.join(scratch, "gold")), "dw_fail",
                                 os.path.join(scratch, "dw"))
    assert "fact_pedidos.id_pedido" in str(failure.value)
    assert not spark.catalog.databaseExists("dw_fail")


def test_warehouse_load_clean(spark, scratch):
    J.write_valid_silver(quality.typed_sales(clean_sales(spark)), os.path.join(scratch, "silver"))
    J.silver_to_gold(spark, os.path.join(scratch, "silver"), os.path.join(scratch, "gold"))
    loaded = warehouse.load_warehouse(spark, J.read_gold(spark, os.path.join(scratch, "gold")), "dw_clean",
                                      os.path.join(scratch, "dw"))
    assert loaded == [("dim_cliente", 2), ("dim_producto", 2), ("dim_tiempo", 1), ("fact_pedidos", 2)]
    assert spark.table("dw_clean.fact_pedidos").schema["fecha"].dataType.simpleString() == "timestamp_ntz"


def test_length_violations_brute_force(spark, sf001):
    got = {(r["table_name"], r["column_name"], r["value"]): (r["length"], r["rows"])
           for r in J.warehouse_length_violations(spark, sf001).collect()}
    raw = read_sales(spark, sf001)
    expected = {}
    from rutalake.operators import star

    tables = {"dim_cliente": star.dim_customer(raw["clientes"]), "dim_producto": star.dim_product(raw["catalogo"]),
              "fact_pedidos": star.fact_orders_from_raw(raw["pedidos"])}
    from rutalake.contracts import WAREHOUSE_LIMITS

    for table, limits in WAREHOUSE_LIMITS.items():
        for row in tables[table].collect():
            for col, limit in limits.items():
                v = row[col]
                if v is not None and len(v) > limit:
                    n = expected.get((table, col, v), (len(v), 0))[1]
                    expected[(table, col, v)] = (len(v), n + 1)
    assert got == expected and got


def test_parse_orders_keeps_every_row(spark, sf001):
    raw = read_raw(spark, sf001, "pedidos")
    assert type_orders(raw).count() == raw.count()


def test_split_valid_law(spark):
    # Made-up rows: a NULL key, a zero amount, both, and a clean row.
    df = spark.createDataFrame([(None, 5.0), ("a", 0.0), (None, -1.0), ("b", 2.0)], "k string, m double")
    rules = [("null_key", F.col("k").isNull()), ("non_positive", F.coalesce(F.col("m") <= 0, F.lit(False)))]
    valid, rejected = quality.split_valid(df, rules)
    assert valid.count() + rejected.count() == df.count()
    reasons = sorted(tuple(r["reasons"]) for r in rejected.collect())
    assert reasons == [("non_positive",), ("null_key",), ("null_key", "non_positive")]


def test_merge_replaces_adds_and_refuses_unclear_batches(spark, scratch):
    columns, path = "code string, state string, amount double", os.path.join(scratch, "orders")
    lake.write_parquet(spark.createDataFrame([("A", "open", 1.0), ("B", "open", 2.0), (None, "open", 3.0)], columns), path)
    batch = spark.createDataFrame([("B", "closed", None), ("C", "closed", 4.0), ("B", "closed", None)], columns)
    expected = {("A", "open", 1.0), ("B", "closed", None), ("C", "closed", 4.0), (None, "open", 3.0)}
    for _ in range(2):
        lake.merge_rows(batch, path, "code")
        rows = [tuple(r) for r in spark.read.parquet(path).collect()]
        assert len(rows) == 4 and set(rows) == expected
    for unclear in ([("A", "closed", 1.0), ("A", "open", 1.0)], [(None, "closed", 1.0)]):
        with pytest.raises(lake.MergeError):
            lake.merge_rows(spark.createDataFrame(unclear, columns), path, "code")
        assert {tuple(r) for r in spark.read.parquet(path).collect()} == expected


def test_missing_export_keeps_the_earlier_landing(spark, scratch):
    exports, root = os.path.join(scratch, "exports"), os.path.join(scratch, "bronze")
    os.makedirs(exports)
    with open(os.path.join(exports, "stores.csv"), "w", newline="", encoding="utf-8") as file:
        file.write('store,remark\n7,"one, ""two""\nthree"\n7,"one, ""two""\nthree"\n,""\n')
    bronze.land_raw({"drivers": spark.createDataFrame([("D1",)], "driver string")}, root)
    names = ("stores", "drivers", "routes")
    assert bronze.land_files(spark, exports, root, names) == [("stores", True, 3), ("drivers", False, 1), ("routes", False, 0)]
    stores = bronze.read_by_header(spark, bronze.table_folder(root, "stores"), ["store", "remark"])
    assert sorted(map(tuple, stores.collect()), key=repr) == [("7", 'one, "two"\nthree')] * 2 + [(None, "")]
    with pytest.raises(bronze.LandingError):
        bronze.land_files(spark, exports, None, names)


def test_warehouse_rows_that_break_a_rule_are_set_aside(spark, scratch):
    at = "timestamp_ntz'2026-02-03 04:05:06'"
    gold = {
        "dim_cliente": spark.sql("select * from values ('C1','a','N','x'), ('C1','b','N','x'), ('C2',repeat('n',101),'N','x') t(id_cliente,nombre,zona,tipo_cliente)"),
        "dim_producto": spark.sql("select 'P1' id_producto, 'Ropa' categoria, 1D precio, 'Express' tipo_entrega"),
        "dim_tiempo": spark.sql(f"select {at} fecha, 2026 anio, 2 mes, 3 dia, 4 hora, 3 dia_semana"),
        "fact_pedidos": spark.sql(f"select id_pedido, id_cliente, 'P1' id_producto, {at} fecha, 1D monto, 'X' estado from values "
                                  "('O1','C1'), ('O1','C1'), ('O1','C2'), ('O2','C2'), ('O3',null), ('O0000000001','C2') t(id_pedido,id_cliente)"),
    }
    audit = os.path.join(scratch, "audit")
    report = warehouse.load_with_keys(spark, gold, "dw_keys", os.path.join(scratch, "dw"), audit)
    assert sorted(report) == sorted([
        ("dim_cliente", "loaded", 1), ("dim_cliente", "repeated_key", 1), ("dim_cliente", "too_long", 1), ("dim_producto", "loaded", 1),
        ("dim_tiempo", "loaded", 1), ("fact_pedidos", "loaded", 2), ("fact_pedidos", "repeated_key", 1),
        ("fact_pedidos", "broken_reference", 2), ("fact_pedidos", "too_long", 1)])
    assert sorted(r["id_pedido"] for r in spark.table("dw_keys.fact_pedidos").collect()) == ["O1", "O3"]
    assert spark.read.parquet(os.path.join(audit, "fact_pedidos")).count() == 4
    spark.sql("drop database dw_keys cascade")
