"""The vehicles behind the plates that cameras read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.typing import has_car
from roadflow.sources.flow import FLOW_CTE_SQL

# One character outside ASCII, then six capital letters or digits.
PLATE_PATTERN = r"^[^\x00-\x7F][A-Z0-9]{6}\z"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plate_of(car: Column | str) -> Column:
    """A plate as it is registered: no spaces around it, a-z as capitals, all else as read."""
    return F.translate(F.trim(F.col(car) if isinstance(car, str) else car), _LOWER, _UPPER)


def vehicle_registry(flow: DataFrame) -> DataFrame:
    """One row per readable plate: its spellings, passages, first and last time, and main monitor.

    Passages shrink to one row per spelling and monitor before they are
    shuffled by plate, and a plate's monitors are counted, not collected.
    """
    seen = (flow.where(has_car()).groupBy("car", "monitor_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("action_time").alias("first"), F.max("action_time").alias("last"))
            .withColumn("plate", plate_of("car")).where(F.col("plate").rlike(PLATE_PATTERN)))
    spellings = seen.groupBy("plate").agg(
        F.count_distinct("car").alias("spellings"), F.sum("n").alias("passages"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    main = (seen.groupBy("plate", "monitor_id").agg(F.sum("n").alias("n"))
            .groupBy("plate").agg(F.min_by("monitor_id", F.struct(-F.col("n"), "monitor_id")).alias("main_monitor")))
    return spellings.join(main, "plate")


def unreadable_plates(flow: DataFrame) -> DataFrame:
    """Plate texts that name no vehicle, with their passages."""
    return (flow.where(has_car() & ~plate_of("car").rlike(PLATE_PATTERN))
            .groupBy("car").agg(F.count(F.lit(1)).alias("passages")))


# Reference SQL (DuckDB) stating the result, for the tests.
VEHICLE_REGISTRY_SQL = rf"""WITH {FLOW_CTE_SQL},
p AS (SELECT *, translate(trim(car, ' '), '{_LOWER}', '{_UPPER}') AS plate FROM flow WHERE car <> ''),
ok AS (SELECT * FROM p WHERE regexp_full_match(plate, '[^\x00-\x7F][A-Z0-9]{{6}}')),
m AS (SELECT plate, monitor_id, row_number() OVER (PARTITION BY plate ORDER BY count(*) DESC, monitor_id) AS r
      FROM ok GROUP BY 1, 2)
SELECT plate, CAST(count(DISTINCT car) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS passages,
       min(action_time) AS first_seen, max(action_time) AS last_seen,
       (SELECT monitor_id FROM m WHERE m.plate = ok.plate AND r = 1) AS main_monitor
FROM ok GROUP BY plate"""
