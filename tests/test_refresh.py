"""The incremental refresh: only new files, no row lost or repeated, failed runs included."""

from __future__ import annotations

import pytest

from rutalake.plans.sales_jobs import gold_tables
from rutalake.operators.quality import typed_sales, valid_rows
from rutalake.sources import bronze, lake
from rutalake.streaming import refresh

CUSTOMERS = "id_cliente string, nombre string, zona string, tipo_cliente string"
PRODUCTS = "id_producto string, categoria string, precio string, tipo_entrega string"
ORDERS = "id_pedido string, id_cliente string, id_producto string, fecha string, monto string, estado string"


@pytest.fixture()
def tables(spark):
    first = [("O1", "C1", "P1", "2025-01-01 10:00:00", "5", "X"), ("O2", "C1", None, None, None, None), (None, "C1", "P1", "2025-01-02", "5", "X"),
             ("O3", "C1", "P1", "2025-01-02", "abc", "two\nlines")]
    second = [first[0], first[1], ("O1", "C1", "P1", "2025-01-01T10:00:00", "5.0", "X"), ("O1", "C1", "P1", "2025-01-01 10:00:00", "5", "Y"), first[2]]
    return {
        "clientes": spark.createDataFrame([("C1", "a", "N", None), (None, "b", "N", None)], CUSTOMERS),
        "catalogo": spark.createDataFrame([("P1", "A", "1.5", None)], PRODUCTS),
    }, spark.createDataFrame(first, ORDERS), spark.createDataFrame(second, ORDERS)


def contents(spark, root, layer, table):
    return sorted((tuple(r) for r in refresh.read_refreshed(spark, root, layer, table).collect()), key=str)


def test_runs_read_only_new_files(spark, scratch, tables, monkeypatch):
    others, first, second = tables
    for name, rows in others.items():
        bronze.add_files(rows, scratch, name)
    bronze.add_files(first, scratch, "pedidos")
    refresh.refresh_new_files(spark, scratch, scratch)
    before = contents(spark, scratch, "gold", "fact_pedidos")
    assert [(r[0], r[-1]) for r in before] == [("O1", 1), ("O2", 1)]
    refresh.refresh_new_files(spark, scratch, scratch)
    assert contents(spark, scratch, "gold", "fact_pedidos") == before

    bronze.add_files(second, scratch, "pedidos")
    write = lake.write_parquet

    def failing(df, path, *rest):
        write(df, path, *rest)
        if "fact_pedidos" in path:
            raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(lake, "write_parquet", failing)
        with pytest.raises(Exception, match="disk full"):
            refresh.refresh_new_files(spark, scratch, scratch)
    refresh.refresh_new_files(spark, scratch, scratch)
    assert [(r[0], r[5], r[-1]) for r in contents(spark, scratch, "gold", "fact_pedidos")] == [("O1", "X", 1), ("O1", "Y", 2), ("O2", None, 1)]
    assert [r[2] for r in contents(spark, scratch, "audit", "pedidos")] == [["numeric_amount"], ["key_not_null"]]

    whole = typed_sales({**others, "pedidos": first.unionAll(second)})
    expected = gold_tables({name: valid_rows(name, rows) for name, rows in whole.items()})
    for name, rows in expected.items():
        got = refresh.read_refreshed(spark, scratch, "gold", name).drop("run")
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty(), name


def test_other_headers_fail_and_change_nothing(spark, scratch, tables):
    others, first, _ = tables
    for name, rows in others.items():
        bronze.add_files(rows, scratch, name)
    bronze.add_files(first.select(*reversed(first.columns)), scratch, "pedidos")
    with pytest.raises(Exception, match="(?i)header"):
        refresh.refresh_new_files(spark, scratch, scratch)
    assert lake.existing_schema(spark, f"{scratch}/gold/fact_pedidos") is None
