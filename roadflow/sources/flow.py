"""Passage and registry ingestion.

``type_flow`` types each passage column once (see ``functions.typing``);
every later analysis starts from its output. Rows whose present text fails
typing are not dropped here: ``flow_rejects`` lists them with the reason so
they can be quarantined and repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.typing import typed_date, typed_speed, typed_timestamp
from roadflow.sources.tables import FLOW_TABLE, REGISTRY_TABLE, read_table

TYPED_COLUMNS = {
    "date": typed_date,
    "action_time": typed_timestamp,
    "speed": typed_speed,
}


def type_flow(raw: DataFrame) -> DataFrame:
    """Typed passages: one row per raw row, identifiers kept exactly as stored."""
    cols = [TYPED_COLUMNS[name](F.col(name)).alias(name) if name in TYPED_COLUMNS
            else F.col(name) for name in schemas.FLOW_FIELDS]
    return raw.select(*cols)


def flow_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose date, time or speed text is present but cannot be typed.

    ``reason`` names the failing columns in the order date, action_time,
    speed, joined by commas.
    """
    failed = [F.when(F.col(name).isNotNull() & fn(F.col(name)).isNull(), F.lit(name))
              for name, fn in TYPED_COLUMNS.items()]
    return (raw.select(*schemas.FLOW_FIELDS, F.concat_ws(",", *failed).alias("reason"))
            .where(F.col("reason") != ""))


def registry_pairs(raw_registry: DataFrame) -> DataFrame:
    """Distinct registered (monitor_id, camera_id) pairs with how often each was entered."""
    return (raw_registry.groupBy("monitor_id", "camera_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def scan_flow(spark: SparkSession, warehouse: str) -> DataFrame:
    return type_flow(read_table(spark, warehouse, FLOW_TABLE))


def scan_registry(spark: SparkSession, warehouse: str) -> DataFrame:
    return registry_pairs(read_table(spark, warehouse, REGISTRY_TABLE))


# Reference SQL (DuckDB) for the typing rules, shared by the other checks as
# the ``flow`` and ``registry`` common table expressions.
DATE_TEXT_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 "THEN TRY_CAST({c} AS DATE) END")
TIMESTAMP_TEXT_SQL = ("CASE WHEN regexp_full_match({c}, "
                      "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                      "THEN TRY_CAST({c} AS TIMESTAMP) END")
SPEED_TEXT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]+') "
                  "THEN TRY_CAST(trim({c}) AS BIGINT) END")

FLOW_CTE_SQL = f"""flow AS (
  SELECT {DATE_TEXT_SQL.format(c='date')} AS date,
         monitor_id, camera_id, car,
         {TIMESTAMP_TEXT_SQL.format(c='action_time')} AS action_time,
         {SPEED_TEXT_SQL.format(c='speed')} AS speed,
         road_id, area_id
  FROM monitor_flow_action)"""

REGISTRY_CTE_SQL = """registry AS (
  SELECT monitor_id, camera_id, CAST(count(*) AS BIGINT) AS copies
  FROM monitor_camera_info GROUP BY monitor_id, camera_id)"""

FLOW_SCAN_SQL = f"WITH {FLOW_CTE_SQL} SELECT * FROM flow"

REGISTRY_SCAN_SQL = f"WITH {REGISTRY_CTE_SQL} SELECT * FROM registry"

FLOW_REJECTS_SQL = f"""WITH checked AS (
  SELECT *,
         date IS NOT NULL AND {DATE_TEXT_SQL.format(c='date')} IS NULL AS bad_date,
         action_time IS NOT NULL AND {TIMESTAMP_TEXT_SQL.format(c='action_time')} IS NULL AS bad_time,
         speed IS NOT NULL AND {SPEED_TEXT_SQL.format(c='speed')} IS NULL AS bad_speed
  FROM monitor_flow_action)
SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id,
       concat_ws(',', CASE WHEN bad_date THEN 'date' END,
                      CASE WHEN bad_time THEN 'action_time' END,
                      CASE WHEN bad_speed THEN 'speed' END) AS reason
FROM checked WHERE bad_date OR bad_time OR bad_speed"""
