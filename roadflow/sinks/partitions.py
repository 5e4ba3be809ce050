"""Day-partitioned passage table: loads replace whole days, merges add what is missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.volume import monitor_daily_volume
from roadflow.schemas import FLOW_FIELDS, FLOW_SCHEMA
from roadflow.session import checkpointed

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def load_day(flow: DataFrame, path: str, day: dt.date | str | None) -> None:
    """Replace one day of the table by the day's typed passages in ``flow``.

    Other days stay as they are. A day without passages ends up empty, and
    ``day`` None stands for the passages without a date. The rows are spread
    evenly over files of a good size, however many tasks read them.
    """
    rows = flow.where(F.col("date").eqNullSafe(F.lit(day).cast("date")))
    (rows.select(*(c for c in FLOW_SCHEMA.fieldNames() if c != "date")).hint("rebalance")
     .write.mode("overwrite").parquet(f"{path}/date={NO_DATE if day is None else day}"))


def load_days(flow: DataFrame, path: str) -> None:
    """Replace each day that ``flow`` holds by its typed passages there.

    All days are written in one pass and put in place at its end; days that
    ``flow`` doesn't hold stay. Rows are dealt by day, and a busy day is spread
    over several files. Passages without a date form a day of their own.
    """
    (flow.select(*FLOW_FIELDS).hint("rebalance", F.col("date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def merge_passages(passages: DataFrame, path: str) -> DataFrame:
    """Add the passages that the table doesn't hold yet, and return them.

    Passages are the same if all their fields are, so each is added once
    however often it was delivered, and rows already there keep their copies.
    Only the days that ``passages`` names are read, and files there stay as
    they are. A merge that was cut off is completed by running it again.
    """
    new = checkpointed(passages.select(*FLOW_FIELDS).distinct())
    days = [r.date for r in new.select("date").distinct().collect()]
    day = F.col("date")
    held = read_days(passages.sparkSession, path).where(day.isin([d for d in days if d]) | (day.isNull() & F.lit(None in days)))
    same = [new[c].eqNullSafe(held[c]) for c in FLOW_FIELDS]
    missing = checkpointed(new.join(held, same, "left_anti"))
    missing.hint("rebalance", day).write.mode("append").partitionBy("date").parquet(path)
    return missing


FIGURES_SCHEMA = "monitor_id string, passages bigint, distinct_cars bigint, day date"


def write_figures(figures: DataFrame, path: str) -> None:
    """Replace the daily figures of each day that ``figures`` holds."""
    (figures.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def update_figures(spark: SparkSession, passages_path: str, path: str, days: list[dt.date]) -> DataFrame:
    """Count ``days`` of the passage table again and replace those whose figures changed.

    Returns the changed figures, old and new. ``days`` are calendar days of
    passage times, so they span more than one load day. Other days are
    neither counted nor written.
    """
    held = spark.read.schema(FIGURES_SCHEMA).parquet(path).where(F.col("day").isin(days)).select(
        "day", "monitor_id", F.col("passages").alias("old_passages"), F.col("distinct_cars").alias("old_cars"))
    time = F.col("action_time")
    rows = read_days(spark, passages_path).where(F.to_date(time).isin(days))
    if days:  # a plain range of times is what the files can be skipped by
        rows = rows.where((time >= F.lit(min(days)).cast("timestamp_ntz"))
                          & (time < F.lit(max(days) + dt.timedelta(days=1)).cast("timestamp_ntz")))
    counted = checkpointed(monitor_daily_volume(rows).join(held, ["day", "monitor_id"], "left"))
    changed = counted.where(~F.col("passages").eqNullSafe(F.col("old_passages")))
    stale = [r.day for r in changed.select("day").distinct().collect()]
    if stale:
        write_figures(counted.where(F.col("day").isin(stale)).select("day", "monitor_id", "passages", "distinct_cars"), path)
    return changed.select("day", "monitor_id", F.coalesce("old_passages", F.lit(0)).alias("old_passages"),
                          F.col("passages").alias("new_passages"), F.coalesce("old_cars", F.lit(0)).alias("old_cars"),
                          F.col("distinct_cars").alias("new_cars"))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned table with the passage schema and column order."""
    return spark.read.schema(FLOW_SCHEMA).parquet(path).select(*FLOW_SCHEMA.fieldNames())
