"""Declared input schemas and fixed result-table schemas."""

from __future__ import annotations

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

# The eight passage fields in table and message order.
FLOW_FIELDS = ["date", "monitor_id", "camera_id", "car", "action_time", "speed",
               "road_id", "area_id"]

# Passages as the warehouse stores them: every column is text.
RAW_FLOW_SCHEMA = StructType([StructField(name, StringType()) for name in FLOW_FIELDS])

# Passages after typing each column once at ingestion.
FLOW_SCHEMA = StructType([
    StructField("date", DateType()),
    StructField("monitor_id", StringType()),
    StructField("camera_id", StringType()),
    StructField("car", StringType()),
    StructField("action_time", TimestampNTZType()),
    StructField("speed", LongType()),
    StructField("road_id", StringType()),
    StructField("area_id", StringType()),
])

RAW_REGISTRY_SCHEMA = StructType([
    StructField("monitor_id", StringType()),
    StructField("camera_id", StringType()),
])

# Raw messages of the passage stream, one per topic partition and offset.
MESSAGE_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("arrival_time", TimestampType()),
    StructField("line", StringType()),
])

# Stream messages parsed into passages, keeping their source position.
STREAM_PASSAGE_SCHEMA = StructType(MESSAGE_SCHEMA.fields[:3] + FLOW_SCHEMA.fields)

TASK_SCHEMA = StructType([
    StructField("task_id", LongType()),
    StructField("task_name", StringType()),
    StructField("create_time", StringType()),
    StructField("start_time", StringType()),
    StructField("finish_time", StringType()),
    StructField("task_type", StringType()),
    StructField("task_status", StringType()),
    StructField("task_param", StringType()),
])

_TASK_ID = StructField("task_id", LongType())
_DETAIL_FIELDS = [f for f in FLOW_SCHEMA.fields if f.name != "area_id"]

# Result tables: each row is stamped with the task that produced it.
RESULT_SCHEMAS: dict[str, StructType] = {
    "monitor_state": StructType([
        _TASK_ID,
        StructField("normal_monitor_count", LongType()),
        StructField("normal_camera_count", LongType()),
        StructField("abnormal_monitor_count", LongType()),
        StructField("abnormal_camera_count", LongType()),
        StructField("abnormal_monitor_camera_infos", StringType()),
    ]),
    "topn_monitor_car_count": StructType([
        _TASK_ID,
        StructField("monitor_id", StringType()),
        StructField("car_count", LongType()),
    ]),
    "topn_monitor_detail_info": StructType([_TASK_ID] + _DETAIL_FIELDS),
    "top10_speed_detail": StructType([_TASK_ID] + _DETAIL_FIELDS),
    "car_track": StructType([
        _TASK_ID,
        StructField("date", DateType()),
        StructField("car", StringType()),
        StructField("car_track", StringType()),
    ]),
    "random_extract_car": StructType([
        _TASK_ID,
        StructField("car_info", StringType()),
        StructField("date_d", DateType()),
        StructField("date_hour", LongType()),
    ]),
}
