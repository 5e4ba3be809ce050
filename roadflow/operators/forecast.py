"""Hourly traffic forecast per monitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_full_day(timed: DataFrame, least_share: float = 0.25) -> Column:
    """The latest ``day`` with at least ``least_share`` of the busiest day's rows, as a scalar.

    Trips that run past midnight leave a few passages on a day that has only
    begun; such a day is passed over.
    """
    daily = timed.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    full = daily.where(F.col("n") >= least_share * daily.agg(F.max("n")).scalar())
    return full.agg(F.max("day")).scalar()


def hourly_volume_forecast(flow: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Forecast each monitor's passages in every hour of the last full day.

    Only days before that day D train the model (see ``last_full_day``). For each (monitor, hour) the daily counts from the first day to
    D - 1 form a series (days without passages count 0), and the forecast is
    its simple exponential smoothing level: ``level = alpha * count + (1 -
    alpha) * level``, started at the first day's count. Unrolled, that is a
    weighted sum of the daily counts with weight ``alpha * (1 - alpha)^age``
    (``(1 - alpha)^age`` for the first day), so the model is one
    aggregation and days without traffic need no rows.
    """
    timed = (flow.where(F.col("action_time").isNotNull())
             .select("monitor_id", F.to_date("action_time").alias("day"),
                     F.hour("action_time").cast("bigint").alias("hour")))
    first, last = timed.agg(F.min("day")).scalar(), last_full_day(timed)
    train = timed.where(F.col("day") < last)
    counts = train.groupBy("monitor_id", "hour", "day").agg(F.count(F.lit(1)).alias("n"))
    age = F.datediff(last, F.col("day")) - 1
    keep = F.pow(F.lit(1.0 - alpha), age)
    weight = F.when(F.col("day") == first, keep).otherwise(F.lit(alpha) * keep)
    level = (counts.groupBy("monitor_id", "hour")
             .agg(F.sum(F.col("n") * weight).alias("level")))
    grid = (train.select("monitor_id").distinct()
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<bigint>"))))
    return (grid.join(level, ["monitor_id", "hour"], "left")
            .select("monitor_id", "hour",
                    F.coalesce("level", F.lit(0.0)).cast("double").alias("predicted")))
