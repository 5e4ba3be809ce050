"""Parsing raw passage messages (tab-separated lines) into typed passages.

The same column expressions serve the batch table of messages and the live
stream, so a message is valid or invalid in exactly the same way in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.sources.flow import TYPED_COLUMNS

FIELD_COUNT = len(schemas.FLOW_FIELDS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields, ``valid`` and a ``reason`` text.

    One trailing carriage return is removed, then the line is split on tabs.
    A valid message has exactly eight fields, non-empty monitor and camera
    ids, and date, time and speed that pass the passage typing rules.
    """
    # The split is produced by a one-row generator: filters on the parsed
    # fields cannot be pushed below it, so the line is split once per message
    # instead of once for every reference in the validity test.
    split = messages.select(*schemas.MESSAGE_SCHEMA.fieldNames(), F.inline(F.array(F.struct(
        F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1).alias("_parts")))))
    parts = F.col("_parts")
    fields = split.select(
        *schemas.MESSAGE_SCHEMA.fieldNames(),
        (F.size(parts) == FIELD_COUNT).alias("_count_ok"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(schemas.FLOW_FIELDS)])
    typed = fields.select(
        *schemas.MESSAGE_SCHEMA.fieldNames(), "_count_ok",
        *[(TYPED_COLUMNS[name](F.col(name)) if name in TYPED_COLUMNS else F.col(name)).alias(name)
          for name in schemas.FLOW_FIELDS])
    count_ok = F.col("_count_ok")
    problems = [
        F.when(~count_ok, F.lit("field_count")),
        F.when(count_ok & (F.coalesce("monitor_id", F.lit("")) == ""), F.lit("monitor_id")),
        F.when(count_ok & (F.coalesce("camera_id", F.lit("")) == ""), F.lit("camera_id")),
    ] + [F.when(count_ok & F.col(name).isNull(), F.lit(name)) for name in TYPED_COLUMNS]
    return (typed.select(*schemas.MESSAGE_SCHEMA.fieldNames(), *schemas.FLOW_FIELDS,
                         F.concat_ws(",", *problems).alias("reason"))
            .withColumn("valid", F.col("reason") == ""))


def valid_passages(parsed: DataFrame) -> DataFrame:
    """Valid messages as typed passages with their partition, offset and arrival time."""
    return parsed.where("valid").select(*schemas.STREAM_PASSAGE_SCHEMA.fieldNames())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their source position, raw line and reason."""
    return parsed.where(~F.col("valid")).select(
        "kafka_partition", "kafka_offset", "arrival_time", "line", "reason")


def parse_flow_lines(messages: DataFrame) -> DataFrame:
    return valid_passages(parse_messages(messages))


PARSE_FLOW_LINES_SQL = r"""WITH split AS (
  SELECT kafka_partition, kafka_offset, arrival_time,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p
  FROM road_realtime_log),
typed AS (
  SELECT kafka_partition, kafka_offset, arrival_time,
         CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[1] AS DATE) END AS date,
         p[2] AS monitor_id, p[3] AS camera_id, p[4] AS car,
         CASE WHEN regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(p[5] AS TIMESTAMP) END AS action_time,
         CASE WHEN regexp_full_match(trim(p[6]), '[0-9]+') THEN TRY_CAST(trim(p[6]) AS BIGINT) END AS speed,
         p[7] AS road_id, p[8] AS area_id
  FROM split WHERE len(p) = 8)
SELECT * FROM typed
WHERE monitor_id <> '' AND camera_id <> ''
  AND date IS NOT NULL AND action_time IS NOT NULL AND speed IS NOT NULL"""
