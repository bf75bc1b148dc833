"""Reports without reference SQL, checked against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rutalake.contracts import ENTREGAS, SENSORES
from rutalake.operators import fleet
from rutalake.operators.forecast import weekly_delivery_forecast
from rutalake.plans import fleet_reports, sales_reports, sales_jobs


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_crew_components_union_find(spark, sf001):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in table(sf001, "entregas"):
        nodes = [n for n in (("driver", r["conductor"]), ("truck", r["vehiculo"])) if n[1] is not None]
        for n in nodes:
            parent.setdefault(n, n)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[a] = b
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = set()
    for members in groups.values():
        label = min(code for _, code in members)
        for kind, code in members:
            expected.add((code, kind, label, len(members)))
    got = {tuple(r) for r in fleet_reports.fleet_crew_components(spark, sf001).collect()}
    assert got == expected


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = fleet_reports.approx_temperature_quantiles_per_vehicle(spark, sf001).collect()
    values = {}
    for r in table(sf001, "sensores"):
        if r["temperatura"] is not None:
            values.setdefault(r["vehiculo"], []).append(r["temperatura"])
    for row in got:
        xs = sorted(values[row["vehiculo"]])
        n = len(xs)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            slack = 0 if n < 100 else 0.01 * n
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r["anio"], r["mes"]): r["customers_estimate"]
           for r in sales_reports.approx_distinct_customers_monthly(spark, sf001).collect()}
    exact = {}
    for r in sales_reports.fact(spark, sf001).where("fecha IS NOT NULL AND id_cliente IS NOT NULL").collect():
        exact.setdefault((r["fecha"].year, r["fecha"].month), set()).add(r["id_cliente"])
    assert set(est) == set(exact)
    for k, ids in exact.items():
        assert abs(est[k] - len(ids)) <= 0.05 * len(ids)


def test_column_profile_brute_force(spark, sf001):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in sales_reports.column_profile(spark, sf001).collect()}
    for name in ("clientes", "catalogo", "pedidos", "entregas"):
        rows = table(sf001, name)
        for col in rows[0]:
            vals = [r[col] for r in rows]
            text = all(v is None or isinstance(v, str) for v in vals)
            non_null = [v for v in vals if v is not None]
            blanks = sum(1 for v in non_null if text and v.strip() == "") if text else 0
            longest = max((len(v) for v in non_null), default=None) if text else None
            assert got[(name, col)] == (len(rows), len(vals) - len(non_null), blanks, len(set(non_null)), longest)


def test_data_quality_report_consistent_with_checks(spark, sf001):
    report = {(r["table_name"], r["rule"]): (r["violations"], r["passed"])
              for r in sales_reports.data_quality_report(spark, sf001).collect()}
    fks = sales_reports.check_foreign_keys(spark, sf001).groupBy("relation").sum("rows").collect()
    fk_rows = {r["relation"]: r["sum(rows)"] for r in fks}
    assert report[("pedidos", "foreign_key:clientes.id_cliente")][0] == fk_rows["pedidos.id_cliente->clientes.id_cliente"]
    assert report[("sensores", "foreign_key:entregas.vehiculo")][0] == fk_rows.get("sensores.vehiculo->entregas.vehiculo", 0)
    unique = sales_reports.check_key_unique(spark, sf001).where("table_name = 'pedidos'").count()
    assert report[("pedidos", "key_unique")] == (unique, unique == 0)
    numeric = sales_reports.check_numeric_amounts(spark, sf001).groupBy().sum("rows").first()[0]
    assert report[("pedidos", "numeric_amount")][0] == numeric
    assert len(report) == 5 + 3 + 3 + 2 + 4


def test_label_model_beats_majority_on_held_out(spark, sf001):
    metrics = {r["split"]: r for r in fleet_reports.critical_label_model(spark, sf001).collect()}
    held = metrics["held_out"]
    assert held["rows"] > 0
    assert held["roc_auc"] > 0.6
    assert held["accuracy"] >= 1 - held["positives"] / held["rows"]


def test_silver_to_gold_counts_match_dimensions(spark, sf001):
    counts = dict((r["table_name"], r["rows"]) for r in sales_jobs.silver_to_gold_sales(spark, sf001).collect())
    assert counts["fact_pedidos"] == sales_reports.fact_orders(spark, sf001).count()
    assert counts["dim_tiempo"] == sales_reports.dim_time(spark, sf001).count()
    assert counts["dim_cliente"] == sales_reports.dim_customer(spark, sf001).count()


def test_approx_amount_quantiles_within_rank_tolerance(spark, sf001):
    values = {}
    for r in sales_reports.star_join_orders(spark, sf001).where("monto IS NOT NULL").collect():
        values.setdefault(r["categoria"], []).append(r["monto"])
    got = sales_reports.approx_amount_quantiles_by_category(spark, sf001).collect()
    assert {r["categoria"] for r in got} == set(values)
    for row in got:
        xs = sorted(values[row["categoria"]])
        n = len(xs)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            slack = 0 if n < 100 else 0.01 * n
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_customer_master_counts_spellings_once(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)

        def clean(text):
            return (text or "").strip(" ").upper() or None

        groups = {}
        for row in {tuple(r.values()) for r in table(folder, "clientes")}:
            if clean(row[0]):
                groups.setdefault(clean(row[0]), []).append(row)
        orders = Counter(clean(r["id_cliente"]) for r in sales_reports.fact(spark, folder).select("id_cliente").collect())
        expected = {}
        for code, rows in groups.items():
            counts = [Counter(clean(r[i]) for r in rows if clean(r[i])) for i in (2, 3)]
            best = [min(c, key=lambda v, c=c: (-c[v], v)) if c else None for c in counts]
            expected[code] = (*best, len(rows), any(len(c) > 1 for c in counts), orders[code])
        got = sales_reports.customer_master(spark, folder).collect()
        assert {r["id_cliente"]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
        assert all(r["nombre"] in {row[1] for row in groups[r["id_cliente"]]} for r in got)


def test_forecast_beats_last_week_and_uses_earlier_weeks_only(spark, sf001):
    deliveries = spark.read.parquet(os.path.join(sf001, "entregas.parquet"))
    week = dt.timedelta(weeks=1)
    demand = Counter((r["zona"], r["hora_programada"].date() - dt.timedelta(days=r["hora_programada"].weekday())) for r in deliveries.collect())
    rows = weekly_delivery_forecast(deliveries).collect()
    last = max(start for _, start in demand)
    zones = {zone for zone, _ in demand if zone is not None}
    assert sorted((r["zona"], r["week_start"]) for r in rows) == sorted((z, last + i * week) for z in zones for i in range(-8, 4))
    known = [r for r in rows if r["week_start"] < last]
    assert all(r["actual"] == demand[r["zona"], r["week_start"]] for r in known)
    assert all(r["actual"] is None for r in rows if r["week_start"] >= last) and all(r["forecast"] >= 0 for r in rows)
    assert sum(abs(r["forecast"] - r["actual"]) for r in known) <= sum(abs(demand[r["zona"], r["week_start"] - week] - r["actual"]) for r in known)
    border = last - 4 * week
    earlier = weekly_delivery_forecast(deliveries.where(F.col("hora_programada") < F.lit(border + week))).collect()
    past = {(r["zona"], r["week_start"]): r["forecast"] for r in earlier}
    assert all(past.get((r["zona"], r["week_start"]), r["forecast"]) == r["forecast"] for r in rows if r["week_start"] <= border)
    assert weekly_delivery_forecast(deliveries.limit(0)).count() == 0


def test_latest_agreement_counts_in_every_time_zone(spark):
    """On that day clocks in New York skip the hour after two."""
    time = dt.datetime(2025, 3, 9, 2, 50)
    agreed = spark.createDataFrame([("O1", time, "A", 10), ("O1", time + dt.timedelta(minutes=20), "B", 10)],
                                   "id_pedido string, registrado timestamp_ntz, tipo_entrega string, tolerancia_min long")
    delivery = spark.createDataFrame([("O1", time, time, "N", "D1", "V1")],
                                     "id_pedido string, hora_programada timestamp_ntz, hora_real timestamp_ntz, zona string, conductor string, vehiculo string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert fleet.zone_delivery_sla_breaches(delivery, agreed).first().tipo_entrega == "B"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_loading_windows_of_any_length(spark):
    noon = dt.datetime(2025, 3, 9, 12)
    hours = [(-30, 2.0), (-24, 3.0), (-13, 9.0), (-12, 1.0), (0, 4.0), (0, None), (11, 5.0), (40, 6.0), (100, 7.0), (101, 8.0)]
    readings = spark.createDataFrame([("V", noon + dt.timedelta(hours=h), 1.0, 1.0, t, "TEMP_CRITICA") for h, t in hours], SENSORES)
    ends = [-25, -24, -18, -13, -12, 0, 11, 100]
    rows = [(f"O{e}", noon, noon + dt.timedelta(hours=e), "Z", "D", "V") for e in ends]
    deliveries = spark.createDataFrame(rows, ENTREGAS)
    found = {r.id_pedido: (r.critical_readings, r.max_temperature) for r in fleet.orders_exposed_to_alerts(deliveries, readings).collect()}
    inside = {e: [t for h, t in hours if -24 <= h <= e] for e in ends}
    assert found == {f"O{e}": (len(t), max(x for x in t if x is not None)) for e, t in inside.items() if t}
