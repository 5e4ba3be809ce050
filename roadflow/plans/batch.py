"""Runnable batch analyses over a warehouse folder.

Each function takes a session and the folder holding the warehouse tables
(``<table>.parquet``), reads and types the inputs, and returns the lazy
result DataFrame; parameters default to the values the analyses are run
with day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import (forecast, health, journeys, lateness, movement, network, quality,
                                sampling, speed, volume)
from roadflow.sources import flow as flow_source
from roadflow.session import new_run_dir
from roadflow.sources.lines import (parse_flow_lines as parse_lines, parse_messages,
                                    rejected_messages, valid_passages)
from roadflow.sources.tables import FLOW_TABLE, MESSAGE_TABLE, read_table


def _flow(spark: SparkSession, warehouse: str) -> DataFrame:
    return flow_source.scan_flow(spark, warehouse)


def _registry(spark: SparkSession, warehouse: str) -> DataFrame:
    return flow_source.scan_registry(spark, warehouse)


# Ingestion
def flow_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    return _flow(spark, warehouse)


def registry_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    return _registry(spark, warehouse)


def parse_flow_lines(spark: SparkSession, warehouse: str, quarantine: str | None = None) -> DataFrame:
    """Valid stored messages as typed passages; invalid ones are written, with
    their partition, offset, raw line and reason, to a quarantine folder (by
    default a fresh one under the shared checkpoint folder)."""
    parsed = parse_messages(read_table(spark, warehouse, MESSAGE_TABLE))
    target = quarantine if quarantine is not None else new_run_dir(spark, "message_rejects")
    rejected_messages(parsed).write.mode("append").parquet(target)
    return valid_passages(parsed)


# Health
def observed_cameras(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.observed_cameras(_flow(spark, warehouse))


def silent_cameras(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.silent_cameras(_flow(spark, warehouse), _registry(spark, warehouse))


def monitor_faults(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.monitor_faults(_flow(spark, warehouse), _registry(spark, warehouse))


def health_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.health_summary(_flow(spark, warehouse), _registry(spark, warehouse))


def health_summary_reporting(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.health_summary(_flow(spark, warehouse), _registry(spark, warehouse),
                                 only_reporting=True)


def unregistered_cameras(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.unregistered_cameras(_flow(spark, warehouse), _registry(spark, warehouse))


def silent_cameras_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.silent_cameras_by_day(_flow(spark, warehouse), _registry(spark, warehouse))


def health_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.health_by_day(_flow(spark, warehouse), _registry(spark, warehouse))


def camera_gap_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return health.camera_gap_report(_flow(spark, warehouse), _registry(spark, warehouse))


# Volume
def monitor_flow_ranking(spark: SparkSession, warehouse: str, n: int | None = None) -> DataFrame:
    return volume.monitor_flow_ranking(_flow(spark, warehouse), n)


def top_monitor_passages(spark: SparkSession, warehouse: str, n: int = 3) -> DataFrame:
    return volume.top_monitor_passages(_flow(spark, warehouse), n)


def top_roads_per_area(spark: SparkSession, warehouse: str, k: int = 3) -> DataFrame:
    return volume.top_roads_per_area(_flow(spark, warehouse), k)


def monitor_daily_volume(spark: SparkSession, warehouse: str) -> DataFrame:
    return volume.monitor_daily_volume(_flow(spark, warehouse))


def hourly_volume_by_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    return volume.hourly_volume_by_monitor(_flow(spark, warehouse))


def top_cars_by_passages(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    return volume.top_cars_by_passages(_flow(spark, warehouse), k)


def approx_distinct_cars_per_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    return volume.approx_distinct_cars_per_monitor(_flow(spark, warehouse))


# Speed
def speed_bands(spark: SparkSession, warehouse: str) -> DataFrame:
    return speed.speed_bands(_flow(spark, warehouse))


def fastest_monitors(spark: SparkSession, warehouse: str, n: int = 3) -> DataFrame:
    return speed.fastest_monitors(_flow(spark, warehouse), n)


def fastest_passages(spark: SparkSession, warehouse: str, n: int = 3, k: int = 10) -> DataFrame:
    return speed.fastest_passages(_flow(spark, warehouse), n, k)


def sliding_avg_speed(spark: SparkSession, warehouse: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    return speed.sliding_avg_speed(_flow(spark, warehouse), start, end)


def hourly_avg_speed(spark: SparkSession, warehouse: str) -> DataFrame:
    return speed.hourly_avg_speed(_flow(spark, warehouse))


def monitor_speed_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    return speed.monitor_speed_outliers(_flow(spark, warehouse))


def speed_bands_by_road(spark: SparkSession, warehouse: str) -> DataFrame:
    return speed.speed_bands_by_road(_flow(spark, warehouse))


def approx_speed_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    return speed.approx_speed_quantiles(_flow(spark, warehouse))


# Journeys
def common_cars_areas(spark: SparkSession, warehouse: str, area_a: str = "01",
                      area_b: str = "02") -> DataFrame:
    return journeys.common_cars_areas(_flow(spark, warehouse), area_a, area_b)


def common_cars_monitors(spark: SparkSession, warehouse: str, monitor_a: str | None = None,
                         monitor_b: str | None = None) -> DataFrame:
    """Cars seen at both monitors; without ids, the two busiest monitors are
    compared, chosen inside the same plan by scalar subqueries."""
    flow = _flow(spark, warehouse)
    if (monitor_a is None) != (monitor_b is None):
        raise ValueError("give both monitors or neither")
    if monitor_a is None:
        top = volume.monitor_flow_ranking(flow, 2)
        monitor_a = top.where(F.col("rank") == 1).select("monitor_id").scalar()
        monitor_b = top.where(F.col("rank") == 2).select("monitor_id").scalar()
    return journeys.common_cars_monitors(flow, monitor_a, monitor_b)


def common_cars_all_area_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    return journeys.common_cars_all_area_pairs(_flow(spark, warehouse))


def car_tracks(spark: SparkSession, warehouse: str) -> DataFrame:
    return journeys.car_tracks(_flow(spark, warehouse))


def car_tracks_per_day(spark: SparkSession, warehouse: str) -> DataFrame:
    return journeys.car_tracks(_flow(spark, warehouse), per_day=True)


def car_revisits(spark: SparkSession, warehouse: str) -> DataFrame:
    return journeys.car_revisits(_flow(spark, warehouse))


def monitor_transitions(spark: SparkSession, warehouse: str) -> DataFrame:
    return journeys.monitor_transitions(_flow(spark, warehouse))


def transition_travel_times(spark: SparkSession, warehouse: str) -> DataFrame:
    return journeys.transition_travel_times(_flow(spark, warehouse))


def trip_od_matrix(spark: SparkSession, warehouse: str, max_gap: int = 30) -> DataFrame:
    return journeys.trip_od_matrix(_flow(spark, warehouse), max_gap)


def cloned_plates(spark: SparkSession, warehouse: str, max_seconds: int = 30) -> DataFrame:
    return journeys.cloned_plates(_flow(spark, warehouse), max_seconds)


def travel_companions(spark: SparkSession, warehouse: str, max_seconds: int = 30, min_monitors: int = 3) -> DataFrame:
    return movement.travel_companions(_flow(spark, warehouse), max_seconds, min_monitors)


def fastest_routes(spark: SparkSession, warehouse: str, start: str | None = None, max_gap: int = 30) -> DataFrame:
    return movement.fastest_routes(_flow(spark, warehouse), start, max_gap)


def next_monitor_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    return movement.next_monitor_forecast(_flow(spark, warehouse))


def monitor_transition_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    return network.transition_rank(journeys.monitor_transitions(_flow(spark, warehouse)))


def monitor_connected_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    return network.connected_groups(journeys.monitor_transitions(_flow(spark, warehouse)))


# Sampling and forecasting
def hourly_quota(spark: SparkSession, warehouse: str, n: int = 100) -> DataFrame:
    return sampling.hourly_quota(_flow(spark, warehouse), n)


def hourly_sample(spark: SparkSession, warehouse: str, n: int = 100, seed: int = 0) -> DataFrame:
    return sampling.hourly_sample(_flow(spark, warehouse), n, seed)


def hourly_volume_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    return forecast.hourly_volume_forecast(_flow(spark, warehouse))


# Data quality
def duplicate_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.duplicate_passages(read_table(spark, warehouse, FLOW_TABLE))


def camera_quality_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.camera_quality(_flow(spark, warehouse))


def flow_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.flow_metrics(read_table(spark, warehouse, FLOW_TABLE))


# Stream lateness, measured over the stored message log
def late_message_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return lateness.late_message_report(parse_lines(read_table(spark, warehouse, MESSAGE_TABLE)))
