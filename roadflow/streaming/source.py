"""The passage message stream: Kafka, or files of stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import MESSAGE_SCHEMA


def read_message_stream(spark: SparkSession, path: str | None = None,
                        kafka_options: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as (kafka_partition, kafka_offset, arrival_time, line).

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...)
    the topic is read directly and the message value becomes ``line``;
    otherwise ``path`` names Parquet files of stored messages, picked up as
    they appear.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("arrival_time"),
                          F.col("value").cast("string").alias("line"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(path)
