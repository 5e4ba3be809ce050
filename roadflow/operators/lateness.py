"""Lateness of the passage stream: how long messages took to arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.typing import epoch_seconds
from roadflow.sources.lines import PARSE_FLOW_LINES_SQL

LATE_AFTER_SECONDS = 60


def lateness_micros() -> Column:
    """Arrival time minus passage time in microseconds, reading the
    zone-less passage time (whole seconds) as UTC; the session time zone
    plays no part."""
    passage = epoch_seconds("action_time") * 1_000_000
    return F.unix_micros("arrival_time") - passage


def late_message_report(passages: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per monitor: valid messages, those later than ``late_after`` seconds,
    and the largest lateness in whole seconds (rounded down, may be negative)."""
    late = lateness_micros()
    return (passages.withColumn("_late", late).groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late") > late_after * 1_000_000).cast("bigint").alias("late"),
        F.floor(F.max("_late") / F.lit(1_000_000)).cast("bigint").alias("max_late_seconds")))


LATE_MESSAGE_REPORT_SQL = f"""WITH valid AS ({PARSE_FLOW_LINES_SQL}),
timed AS (SELECT monitor_id, epoch_us(arrival_time) - epoch_us(action_time) AS late FROM valid)
SELECT monitor_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE late > 60000000) AS BIGINT) AS late,
       CAST(floor(max(late) / 1000000) AS BIGINT) AS max_late_seconds
FROM timed GROUP BY monitor_id"""
