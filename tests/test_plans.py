"""Physical plans: no Python in the hot path, filters and projections reach the scan."""

from __future__ import annotations

import pytest

from rutalake.plans import fleet_reports, sales_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    sales_reports.sales_by_segment, sales_reports.revenue_pareto_customers, sales_reports.customer_rank_in_zone,
    fleet_reports.vehicle_trips, fleet_reports.delivery_last_temperature, fleet_reports.orders_exposed_to_alerts,
    
])
def test_no_python_udf(spark, sf001, fn):
    text = plan(fn(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_filters_pushed_and_columns_pruned(spark, sf001):
    text = plan(fleet_reports.driver_on_time_rate(spark, sf001))
    assert "PushedFilters: [IsNotNull(conductor)]" in text
    assert "ReadSchema: struct<hora_programada:timestamp_ntz,hora_real:timestamp_ntz,conductor:string,vehiculo:string>" in text


def test_time_dimension_is_not_joined(spark, sf001):
    text = plan(sales_reports.star_join_orders(spark, sf001))
    assert text.count("Join") <= 4


def test_deliveries_are_not_multiplied_in_a_broadcast(spark, sf001):
    assert "BroadcastExchange" not in plan(fleet_reports.orders_exposed_to_alerts(spark, sf001))


def test_loading_windows_take_two_rows_and_one_a_day(spark, sf001):
    text = plan(fleet_reports.driver_vehicle_temperature_exposure(spark, sf001))
    assert "INTERVAL '01' HOUR" not in text and "date_trunc(hour" not in text
