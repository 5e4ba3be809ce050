"""Structured Streaming jobs over the passage message stream.

All jobs parse messages with the same rules as the batch parser, keep their
progress in a checkpoint folder, and write each micro-batch exactly once
(see ``streaming.sinks``). Windowed aggregates run in update mode: every
micro-batch emits the windows it changed, and the result table is the last
version of each window. Without a watermark a message counts however late
it arrives; the state is bounded by the windows of the selected day (or, for
the 5-minute counts, by one row per monitor and 5 minutes of traffic). A
watermark can be given to bound state further, at the price of dropping
messages later than it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from roadflow import schemas
from roadflow.functions.typing import epoch_seconds
from roadflow.operators.speed import (HOURLY_AVG_SPEED_SQL, hourly_avg_speed, interval_seconds, sliding_avg_speed_sql,
                                      windows_from_panes)
from roadflow.session import new_run_dir
from roadflow.sources.flow import REGISTRY_CTE_SQL, scan_flow, scan_registry
from roadflow.sources.lines import (PARSE_FLOW_LINES_SQL, parse_messages, rejected_messages,
                                    valid_passages)
from roadflow.sources.tables import MESSAGE_TABLE, stream_path
from roadflow.streaming.sinks import (BLOCK_SECONDS, latest_versions, read_batches, read_changes, write_batch,
                                      write_versions)
from roadflow.streaming.source import read_message_stream

TRIGGER_INTERVAL = "5 seconds"
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 seconds"
COUNT_WINDOW = "5 minutes"
# The day the stored message log covers, used when no day is given.
DEFAULT_STREAM_DAY = "2026-04-13"
# Most files of stored messages that one micro-batch takes.
FILES_PER_BATCH = 256
# Bad lines are counted without a monitor, in the hour they arrived; this one if that is unknown.
_NO_TIME = "1970-01-01 00:00:00"

PANE_CHANGES = StructType([
    StructField("pane", TimestampNTZType()),
    StructField("monitor_id", StringType()),
    StructField("speed_sum", LongType()),
    StructField("passages", LongType()),
])

MEANS = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("window_end", TimestampNTZType()),
    StructField("monitor_id", StringType()),
    StructField("avg_speed", LongType()),
])

COUNT_CHANGES = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("window_end", TimestampNTZType()),
    StructField("monitor_id", StringType()),
    StructField("speed_sum", LongType()),
    StructField("passages", LongType()),
])

PANE_KEYS = ["pane", "monitor_id"]
WINDOW_KEYS = ["window_start", "monitor_id"]
CAMERA_HOUR_KEYS = ["window_start", "monitor_id", "camera_id"]

SEEN_HOURS = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("monitor_id", StringType()),
    StructField("camera_id", StringType()),
    StructField("passages", LongType()),
])

REJECT_SCHEMA = StructType(schemas.MESSAGE_SCHEMA.fields + [StructField("reason", StringType())])


def _start(df: DataFrame, write, checkpoint: str, trigger: str | None,
           output_mode: str = "append") -> StreamingQuery:
    """Start ``df`` with ``write`` for each micro-batch: ``trigger`` is a
    processing-time interval (5 seconds when None) or "available_now" to
    consume what is there and stop."""
    writer = (df.writeStream.foreachBatch(write).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or TRIGGER_INTERVAL)
    return writer.start()


def _counted(messages: DataFrame) -> DataFrame:
    """Parsed messages, with valid and bad line counts reported in each
    micro-batch's progress under ``message_quality``."""
    parsed = parse_messages(messages)
    return parsed.observe("message_quality", F.count(F.lit(1)).alias("messages"),
                          F.count_if(~F.col("valid")).alias("bad_lines"))


def _on_day(passages: DataFrame, day: dt.date | str | None) -> DataFrame:
    if day is None:
        return passages
    return passages.where(F.to_date("action_time") == F.lit(str(day)).cast("date"))


def _event_time(passages: DataFrame, watermark: str | None) -> tuple[DataFrame, Column]:
    """The event-time column to window on; with a watermark the zone-less
    passage time is read as UTC, since watermarks need a zoned timestamp."""
    if watermark is None:
        return passages, F.col("action_time")
    timed = passages.withColumn("event_time", F.to_utc_timestamp(
        F.col("action_time").cast("timestamp"), F.current_timezone()))
    return timed.withWatermark("event_time", watermark), F.col("event_time")


def _window_bounds(w: str, watermark: str | None) -> list[Column]:
    if watermark is None:
        return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]
    local = [F.from_utc_timestamp(F.col(f"{w}.{b}"), F.current_timezone()).cast("timestamp_ntz")
             for b in ("start", "end")]
    return [local[0].alias("window_start"), local[1].alias("window_end")]


def ingest_passages(messages: DataFrame, passages_path: str, rejects_path: str, checkpoint: str,
                    trigger: str | None = None) -> StreamingQuery:
    """Append valid messages as passages and invalid ones as rejects.

    Messages are not deduplicated by content: a redelivered line has its own
    partition and offset and stays a separate row.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch)
        write_batch(valid_passages(parsed), passages_path, batch_id)
        write_batch(rejected_messages(parsed), rejects_path, batch_id)

    return _start(messages, write, checkpoint, trigger)


def sliding_speed(messages: DataFrame, changes_path: str, checkpoint: str,
                  day: dt.date | str | None = DEFAULT_STREAM_DAY, slide: str = WINDOW_SLIDE,
                  watermark: str | None = None, trigger: str | None = None,
                  means_path: str | None = None, length: str = WINDOW_LENGTH) -> StreamingQuery:
    """Speed sums and counts per monitor and ``slide``-sized pane of passage
    time, for passages of ``day``.

    The state holds one pane per monitor and 5 seconds of traffic rather
    than the 120 overlapping windows each passage belongs to. With
    ``means_path`` every micro-batch also writes the mean speed of each
    window of ``length`` that it changed; otherwise the windows are assembled
    from the panes when the result is read.

    Bad lines are dropped. Their number is kept among the panes, so it too
    survives a restart (see ``bad_lines``); a watermark leaves it out.
    """
    valid = F.col("valid")
    wanted = F.lit(True) if day is None else F.to_date("action_time") == F.lit(str(day)).cast("date")
    arrived = F.coalesce(F.date_trunc("hour", "arrival_time").cast("timestamp_ntz"), F.lit(_NO_TIME).cast("timestamp_ntz"))
    lines = _counted(messages).where(~valid | wanted).select(
        F.when(valid, F.col("action_time")).otherwise(arrived).alias("action_time"),
        F.when(valid, F.col("monitor_id")).alias("monitor_id"), F.when(valid, F.col("speed")).alias("speed"))
    passages, event = _event_time(lines, watermark)
    updates = (passages.groupBy(F.window(event, slide).alias("w"), "monitor_id")
               .agg(F.sum("speed").alias("speed_sum"), F.count(F.lit(1)).alias("passages"))
               .select(_window_bounds("w", watermark)[0].alias("pane"), "monitor_id",
                       "speed_sum", "passages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        blocks = write_versions(batch, changes_path, batch_id, PANE_KEYS, "pane")
        if means_path:
            changed = read_changes(spark, changes_path, PANE_CHANGES, batch_id, blocks).where("monitor_id is not null")
            reach = -(-interval_seconds(length) // BLOCK_SECONDS)
            near = sorted({block + i for block in blocks for i in range(-reach, reach + 1)})
            means = changed_windows(_panes(spark, changes_path, near), changed, length, slide)
            write_versions(means, means_path, batch_id, WINDOW_KEYS, "window_start")

    return _start(updates, write, checkpoint, trigger, "update")


def _panes(spark: SparkSession, changes_path: str, blocks: list[int] | None = None) -> DataFrame:
    return latest_versions(spark, changes_path, PANE_CHANGES, PANE_KEYS, blocks).where("monitor_id is not null")


def changed_windows(panes: DataFrame, changed: DataFrame, length: str = WINDOW_LENGTH,
                    slide: str = WINDOW_SLIDE) -> DataFrame:
    """Mean speeds of the windows that hold a ``changed`` pane, from all ``panes``.

    Time is cut into blocks as long as a window. A pane lies in windows that
    start in its own block or the one before, and those reach into the block
    after, so only panes of three blocks are read for it.
    """
    def block(time: str) -> Column:
        return F.floor(epoch_seconds(time) / interval_seconds(length))

    def near(*steps: int) -> DataFrame:
        blocks = F.array(*(block("pane") + i for i in steps))
        return changed.select("monitor_id", F.explode(blocks).alias("block")).distinct()

    around = panes.withColumn("block", block("pane")).join(near(-1, 0, 1), ["monitor_id", "block"], "left_semi")
    windows = windows_from_panes(around.drop("block"), length, slide).withColumn("block", block("window_start"))
    return windows.join(near(-1, 0), ["monitor_id", "block"], "left_semi").select(*MEANS.fieldNames())


def sliding_speed_result(spark: SparkSession, changes_path: str, length: str = WINDOW_LENGTH,
                         slide: str = WINDOW_SLIDE) -> DataFrame:
    """The sliding mean speeds from the last version of every pane."""
    return windows_from_panes(_panes(spark, changes_path), length, slide)


def bad_lines(spark: SparkSession, changes_path: str) -> DataFrame:
    """How many bad lines ``sliding_speed`` has dropped so far, as ``bad_lines``."""
    dropped = latest_versions(spark, changes_path, PANE_CHANGES, PANE_KEYS).where("monitor_id is null")
    return dropped.agg(F.coalesce(F.sum("passages"), F.lit(0)).alias("bad_lines"))


def _versions_writer(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_versions(batch, path, batch_id, keys, "window_start")

    return write


def monitor_counts(messages: DataFrame, changes_path: str, checkpoint: str,
                   window: str = COUNT_WINDOW, watermark: str | None = None,
                   trigger: str | None = None) -> StreamingQuery:
    """Passages and speed sums per monitor in tumbling windows of passage time."""
    passages, event = _event_time(valid_passages(_counted(messages)), watermark)
    updates = (passages.groupBy(F.window(event, window).alias("w"), "monitor_id")
               .agg(F.sum("speed").alias("speed_sum"), F.count(F.lit(1)).alias("passages"))
               .select(*_window_bounds("w", watermark), "monitor_id", "speed_sum", "passages"))
    return _start(updates, _versions_writer(changes_path, WINDOW_KEYS), checkpoint, trigger, "update")


def monitor_counts_result(spark: SparkSession, changes_path: str) -> DataFrame:
    return (latest_versions(spark, changes_path, COUNT_CHANGES, WINDOW_KEYS)
            .select("window_start", "monitor_id", "passages",
                    F.expr("speed_sum div passages").cast("bigint").alias("avg_speed")))


def camera_hours(messages: DataFrame, registry: DataFrame, changes_path: str, checkpoint: str,
                 day: dt.date | str = DEFAULT_STREAM_DAY,
                 trigger: str | None = None) -> StreamingQuery:
    """Per hour of ``day``, the registered cameras that sent valid messages.

    The stream is joined with the static registry, so only registered pairs
    reach the state.
    """
    passages = _on_day(valid_passages(_counted(messages)), day)
    registered = passages.join(registry.select("monitor_id", "camera_id"),
                               ["monitor_id", "camera_id"], "left_semi")
    updates = (registered.groupBy(F.window("action_time", "1 hour").start.alias("window_start"),
                                  "monitor_id", "camera_id")
               .agg(F.count(F.lit(1)).alias("passages")))
    return _start(updates, _versions_writer(changes_path, CAMERA_HOUR_KEYS), checkpoint, trigger, "update")


def silent_hours(spark: SparkSession, changes_path: str, registry: DataFrame,
                 day: dt.date | str = DEFAULT_STREAM_DAY) -> DataFrame:
    """(hour, registered camera) pairs of ``day`` without any valid message.

    Every registered camera carries the hours it was heard in; its silent
    hours are the day's 24 hours minus those.
    """
    heard = (latest_versions(spark, changes_path, SEEN_HOURS, CAMERA_HOUR_KEYS)
             .groupBy("monitor_id", "camera_id")
             .agg(F.collect_set("window_start").alias("heard")))
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)),
                        lambda h: F.timestamp_add("HOUR", h, start))
    return (registry.select("monitor_id", "camera_id").join(heard, ["monitor_id", "camera_id"], "left")
            .select(F.explode(F.array_except(hours, F.coalesce(
                "heard", F.array().cast("array<timestamp_ntz>")))).alias("window_start"),
                "monitor_id", "camera_id"))


SPEED_COMPARISON = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField("monitor_id", StringType()),
    StructField("avg_speed", LongType()),
    StructField("usual_speed", LongType()),
    StructField("difference", LongType()),
])


def speed_vs_usual(messages: DataFrame, usual: DataFrame, results_path: str, checkpoint: str,
                   day: dt.date | str = DEFAULT_STREAM_DAY, window: str = WINDOW_LENGTH,
                   trigger: str | None = None) -> StreamingQuery:
    """Mean speed per monitor and ``window`` of ``day`` beside the ``usual`` one.

    ``usual`` holds ``avg_speed`` per ``monitor_id`` and ``hour`` of day. It has
    a row per monitor and hour at most, so every micro-batch joins the windows
    it changed to all of it. A monitor without history has no usual speed.
    """
    passages = _on_day(valid_passages(_counted(messages)), day)
    live = (passages.groupBy(F.window("action_time", window).start.alias("window_start"), "monitor_id")
            .agg(F.expr("sum(speed) div count(1)").alias("avg_speed"))
            .withColumn("hour", F.hour("window_start").cast("bigint")))
    known = usual.select("monitor_id", "hour", F.col("avg_speed").cast("bigint").alias("usual_speed"))
    compared = live.join(known, ["monitor_id", "hour"], "left").select(
        "window_start", "monitor_id", "avg_speed", "usual_speed", (F.col("avg_speed") - F.col("usual_speed")).alias("difference"))
    return _start(compared, _versions_writer(results_path, WINDOW_KEYS), checkpoint, trigger, "update")


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_message_stream(spark, stream_path(warehouse, MESSAGE_TABLE), max_files_per_trigger=FILES_PER_BATCH)


# Runnable jobs: consume the stored message log to its end and return the result.
# Called again with the same ``output`` folder, a job goes on from its saved progress.
def stream_ingest_passages(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    run = output or new_run_dir(spark, "stream_ingest_passages")
    _await(ingest_passages(_messages(spark, warehouse), f"{run}/passages", f"{run}/rejects",
                           f"{run}/checkpoint", "available_now"))
    return read_batches(spark, f"{run}/passages", schemas.STREAM_PASSAGE_SCHEMA)


def sliding_avg_speed_stream(spark: SparkSession, warehouse: str,
                             day: str = DEFAULT_STREAM_DAY, output: str | None = None) -> DataFrame:
    run = output or new_run_dir(spark, "sliding_avg_speed_stream")
    _await(sliding_speed(_messages(spark, warehouse), f"{run}/changes", f"{run}/checkpoint", day,
                         trigger="available_now"))
    return sliding_speed_result(spark, f"{run}/changes")


def road_speed_stream_job(spark: SparkSession, warehouse: str, day: str = DEFAULT_STREAM_DAY, output: str | None = None,
                          trigger: str | None = "available_now") -> DataFrame:
    """The live speed job: each micro-batch writes the mean speed of every
    10-minute window that it changed to ``means`` in the output folder.

    In production pass ``trigger=None`` for 5-second micro-batches that run
    until stopped; a restart with the same output folder resumes from the
    saved progress. Returns each window once, with its last mean.
    """
    run = output or new_run_dir(spark, "road_speed_stream_job")
    _await(sliding_speed(_messages(spark, warehouse), f"{run}/changes", f"{run}/checkpoint", day,
                         trigger=trigger, means_path=f"{run}/means"))
    return latest_versions(spark, f"{run}/means", MEANS, WINDOW_KEYS)


def stream_monitor_counts(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    run = output or new_run_dir(spark, "stream_monitor_counts")
    _await(monitor_counts(_messages(spark, warehouse), f"{run}/changes", f"{run}/checkpoint",
                          trigger="available_now"))
    return monitor_counts_result(spark, f"{run}/changes")


def stream_silent_cameras(spark: SparkSession, warehouse: str,
                          day: str = DEFAULT_STREAM_DAY, output: str | None = None) -> DataFrame:
    run = output or new_run_dir(spark, "stream_silent_cameras")
    registry = scan_registry(spark, warehouse)
    _await(camera_hours(_messages(spark, warehouse), registry, f"{run}/changes",
                        f"{run}/checkpoint", day, "available_now"))
    return silent_hours(spark, f"{run}/changes", registry, day)


def _usual_speeds(spark: SparkSession, warehouse: str, path: str) -> DataFrame:
    """The hourly mean speeds of the passage table, computed once and kept at ``path``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        hourly_avg_speed(scan_flow(spark, warehouse)).write.parquet(path)
        return spark.read.parquet(path)


def stream_speed_vs_usual_job(spark: SparkSession, warehouse: str, day: str = DEFAULT_STREAM_DAY, output: str | None = None,
                              trigger: str | None = "available_now") -> DataFrame:
    """Live 10-minute mean speeds against the usual ones, to see jams as they form.

    The summary of the past is kept in the output folder, so a restarted job
    compares with the same figures. Returns each window once, as last written.
    """
    run = output or new_run_dir(spark, "stream_speed_vs_usual_job")
    _await(speed_vs_usual(_messages(spark, warehouse), _usual_speeds(spark, warehouse, f"{run}/usual"), f"{run}/windows",
                          f"{run}/checkpoint", day, trigger=trigger))
    return latest_versions(spark, f"{run}/windows", SPEED_COMPARISON, WINDOW_KEYS)


# Reference SQL (DuckDB) stating the final result of each job over the whole log.
_VALID_CTE_SQL = f"flow AS ({PARSE_FLOW_LINES_SQL})"

STREAM_INGEST_PASSAGES_SQL = PARSE_FLOW_LINES_SQL

SLIDING_AVG_SPEED_STREAM_SQL = sliding_avg_speed_sql(
    _VALID_CTE_SQL, f"CAST(action_time AS DATE) = DATE '{DEFAULT_STREAM_DAY}'")

STREAM_MONITOR_COUNTS_SQL = f"""WITH {_VALID_CTE_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, action_time) AS window_start, monitor_id,
       CAST(count(*) AS BIGINT) AS passages, CAST(sum(speed) // count(*) AS BIGINT) AS avg_speed
FROM flow GROUP BY 1, 2"""

STREAM_SILENT_CAMERAS_SQL = f"""WITH {_VALID_CTE_SQL}, {REGISTRY_CTE_SQL},
hours AS (SELECT DATE '{DEFAULT_STREAM_DAY}' + i * INTERVAL 1 HOUR AS window_start FROM range(24) t(i)),
heard AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, action_time) AS window_start, monitor_id, camera_id
          FROM flow WHERE CAST(action_time AS DATE) = DATE '{DEFAULT_STREAM_DAY}')
SELECT h.window_start, r.monitor_id, r.camera_id FROM hours h CROSS JOIN registry r
WHERE NOT EXISTS (SELECT 1 FROM heard x WHERE x.window_start = h.window_start
                  AND x.monitor_id = r.monitor_id AND x.camera_id = r.camera_id)"""


STREAM_SPEED_VS_USUAL_SQL = f"""WITH live AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, action_time) AS window_start, monitor_id,
         CAST(sum(speed) // count(*) AS BIGINT) AS avg_speed
  FROM ({PARSE_FLOW_LINES_SQL}) m WHERE CAST(action_time AS DATE) = DATE '{DEFAULT_STREAM_DAY}' GROUP BY 1, 2),
usual AS ({HOURLY_AVG_SPEED_SQL})
SELECT window_start, live.monitor_id, live.avg_speed, usual.avg_speed AS usual_speed,
       live.avg_speed - usual.avg_speed AS difference
FROM live LEFT JOIN usual ON usual.monitor_id = live.monitor_id AND usual.hour = hour(window_start)"""
