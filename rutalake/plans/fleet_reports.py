"""Fleet report jobs over deliveries and truck readings.

Each takes a session and the folder of raw tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rutalake.operators import fleet, forecast, relief
from rutalake.plans.sales_reports import fact
from rutalake.sources.raw import read_raw


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "entregas")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "sensores")


def orders_without_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.orders_without_delivery(fact(spark, folder), _deliveries(spark, folder))


def repeated_delivery_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.repeated_delivery_attempts(_deliveries(spark, folder))


def delivery_punctuality_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.delivery_punctuality_by_zone(_deliveries(spark, folder))


def driver_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.driver_on_time_rate(_deliveries(spark, folder))


def delivery_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.delivery_delay_percentiles(_deliveries(spark, folder))


def deliveries_per_vehicle_day(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.deliveries_per_vehicle_day(_deliveries(spark, folder))


def fleet_crew_components(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_crew_components(_deliveries(spark, folder))


def vehicle_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_activity_summary(_deliveries(spark, folder), _readings(spark, folder))


def delivery_last_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.delivery_last_temperature(_deliveries(spark, folder), _readings(spark, folder))


def orders_exposed_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.orders_exposed_to_alerts(_deliveries(spark, folder), _readings(spark, folder))


def vehicle_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_daily_temperature(_readings(spark, folder))


def vehicle_last_position(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_last_position(_readings(spark, folder))


def cold_chain_excursions(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.cold_chain_excursions(_readings(spark, folder))


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_trips(_readings(spark, folder))


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.vehicle_daily_distance(_readings(spark, folder))


def alert_grid_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.alert_grid_heatmap(_readings(spark, folder))


def temperature_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.temperature_anomaly_scores(_readings(spark, folder))


def approx_temperature_quantiles_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_temperature_quantiles_per_vehicle(_readings(spark, folder))


def critical_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the critical-label model and report train and held-out metrics."""
    from rutalake.operators.model import train_critical_label_model

    return train_critical_label_model(_readings(spark, folder)).metrics


def reading_gaps_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.reading_gaps_per_vehicle(_readings(spark, folder))


def delivery_route_density(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.delivery_route_density(_deliveries(spark, folder))


def driver_vehicle_temperature_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.driver_vehicle_temperature_exposure(_deliveries(spark, folder), _readings(spark, folder))


def zone_delivery_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.zone_delivery_sla_breaches(_deliveries(spark, folder), spark.read.parquet(f"{folder}/compromisos.parquet"))


def weekly_delivery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weekly_delivery_forecast(_deliveries(spark, folder))


def nearest_relief_truck(spark: SparkSession, folder: str) -> DataFrame:
    readings = _readings(spark, folder)
    return relief.nearest_relief_truck(fleet.cold_chain_excursions(readings), readings)


def truck_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.truck_peak_load(_deliveries(spark, folder))
