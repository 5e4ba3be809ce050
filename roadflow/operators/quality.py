"""Data-quality checks over the raw passage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.typing import has_car, typed_speed
from roadflow.session import tasks_for
from roadflow.sources.flow import FLOW_CTE_SQL


def duplicate_passages(raw: DataFrame) -> DataFrame:
    """Per (monitor, camera): all rows and the extra rows that repeat another exactly.

    Identical rows are counted by grouping on all eight columns (nulls group
    together), then summed per camera; only cameras that fired twice stay.
    Nearly all rows differ, so they are dealt to as many tasks as they need
    before they are grouped.
    """
    dealt = raw.select(*schemas.FLOW_FIELDS).repartition(tasks_for(raw), *schemas.FLOW_FIELDS)
    copies = dealt.groupBy(*schemas.FLOW_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy("monitor_id", "camera_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"))
            .where(F.col("extra_rows") > 0))


def metric_columns(raw: DataFrame) -> list:
    """Side counts and collected values, as aggregate expressions.

    Collected values reach one row, so only the low-cardinality area ids are
    collected.
    """
    speed = F.col("speed")
    car = F.col("car")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(speed.isNotNull() & typed_speed(speed).isNull()).cast("bigint").alias("bad_speed_rows"),
        F.count_if(car.isNull() | (car == "")).cast("bigint").alias("missing_car_rows"),
        F.sort_array(F.collect_set("area_id")).alias("area_ids"),
    ]


def values_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """One row: the sorted values of ``column`` that contain ``text``.

    Only for columns whose matching values are few; for open-ended columns
    filter and keep the rows instead.
    """
    c = F.col(column)
    return df.agg(F.sort_array(F.collect_list(F.when(c.contains(text), c))).alias(f"{column}_matches"))


def flow_metrics(raw: DataFrame) -> DataFrame:
    """Exactly one row of side metrics over the raw passages, gathered in one pass."""
    return raw.agg(*metric_columns(raw))


def observe_flow_metrics(raw: DataFrame, name: str = "flow_metrics") -> tuple[DataFrame, Observation]:
    """Attach the same metrics to any job reading ``raw``; they are filled in
    when that job's action runs, without a separate pass."""
    observation = Observation(name)
    return raw.observe(observation, *metric_columns(raw)), observation


def camera_quality(flow: DataFrame) -> DataFrame:
    """Per camera: passages, how many lack a plate, speed or time, and its mean
    speed beside that of the other cameras at its monitor, from typed passages."""
    cameras = flow.groupBy("monitor_id", "camera_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_if(~has_car()).alias("missing_car"),
        F.count_if(F.col("speed").isNull()).alias("missing_speed"),
        F.count_if(F.col("action_time").isNull()).alias("missing_time"),
        F.sum("speed").alias("total"), F.count("speed").alias("n"))
    monitor = Window.partitionBy("monitor_id")
    others = F.sum("total").over(monitor) - F.coalesce("total", F.lit(0)), F.sum("n").over(monitor) - F.col("n")
    return cameras.select("monitor_id", "camera_id", "passages", "missing_car", "missing_speed", "missing_time",
                          F.try_divide("total", "n").alias("avg_speed"), F.try_divide(*others).alias("others_avg_speed"))


DUPLICATE_PASSAGES_SQL = """WITH copies AS (
  SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id, count(*) AS n
  FROM monitor_flow_action GROUP BY ALL)
SELECT monitor_id, camera_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM copies GROUP BY monitor_id, camera_id HAVING sum(n - 1) > 0"""

FLOW_METRICS_SQL = """SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE speed IS NOT NULL AND NOT coalesce(regexp_full_match(trim(speed), '[0-9]+')
       AND TRY_CAST(trim(speed) AS BIGINT) IS NOT NULL, false)) AS BIGINT) AS bad_speed_rows,
  CAST(count(*) FILTER (WHERE car IS NULL OR car = '') AS BIGINT) AS missing_car_rows,
  coalesce(list_sort(list(DISTINCT area_id) FILTER (WHERE area_id IS NOT NULL)), []) AS area_ids
FROM monitor_flow_action"""


CAMERA_QUALITY_SQL = f"""WITH {FLOW_CTE_SQL},
c AS (SELECT DISTINCT monitor_id, camera_id FROM flow)
SELECT c.monitor_id, c.camera_id, CAST(count(*) FILTER (f.camera_id = c.camera_id) AS BIGINT) AS passages,
       CAST(count(*) FILTER (f.camera_id = c.camera_id AND coalesce(f.car, '') = '') AS BIGINT) AS missing_car,
       CAST(count(*) FILTER (f.camera_id = c.camera_id AND f.speed IS NULL) AS BIGINT) AS missing_speed,
       CAST(count(*) FILTER (f.camera_id = c.camera_id AND f.action_time IS NULL) AS BIGINT) AS missing_time,
       avg(f.speed) FILTER (f.camera_id = c.camera_id) AS avg_speed,
       avg(f.speed) FILTER (f.camera_id <> c.camera_id) AS others_avg_speed
FROM c JOIN flow f ON f.monitor_id = c.monitor_id GROUP BY 1, 2"""
