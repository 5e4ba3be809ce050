"""Exactly-once micro-batch output.

Appended rows: each micro-batch writes into its own ``batch_id=N`` folder with
overwrite. After a failure Spark replays an unfinished batch with the same id
and the same offsets, so the replay replaces what the failed attempt left
instead of adding to it; with the checkpointed offsets a restart neither
repeats nor loses rows.

Changing rows (windows that later messages update) are kept by version, in
blocks of one hour of their own time. A micro-batch lists and reads only the
blocks it touches. Old blocks are left alone, so its work follows what
arrives, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from roadflow.functions.typing import epoch_seconds

#: Seconds of row time in one block of versions.
BLOCK_SECONDS = 3600
#: A block is merged when so many batches have changed it since the last time.
MERGE_EVERY = 100
_FOLDERS = StructType([StructField("block", LongType()), StructField("merged", BooleanType()),
                       StructField("batch_id", LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``path``."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def block_of(time: str) -> Column:
    return F.floor(epoch_seconds(time) / BLOCK_SECONDS)


def _write(rows: DataFrame, path: str, batch_id: int, merged: bool) -> None:
    # only the folders of this batch are overwritten
    (rows.withColumn("merged", F.lit(merged)).withColumn("batch_id", F.lit(int(batch_id))).hint("rebalance", F.col("block"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_FOLDERS.fieldNames()).parquet(path))


def write_versions(df: DataFrame, path: str, batch_id: int, keys: list[str], time: str,
                   merge_every: int = MERGE_EVERY) -> list[int]:
    """Write the rows that a micro-batch changed, one per key, and return their blocks.

    ``time`` is the column that tells a row's block; it is one of the keys. In
    a block that ``merge_every`` batches have changed, the last version of
    every key is written as well, so a reader goes through that table and few
    batches.
    """
    seen = Observation()
    rows = df.withColumn("block", block_of(time))
    _write(rows.observe(seen, F.collect_set("block").alias("blocks")), path, batch_id, merged=False)
    blocks = sorted(seen.get["blocks"])
    due = [block for block in blocks if len(_batches_since_merge(df.sparkSession, path, block)[1]) >= merge_every]
    if due:
        current = latest_versions(df.sparkSession, path, df.schema, keys, due)
        _write(current.withColumn("block", block_of(time)), path, batch_id, merged=True)
    return blocks


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any store that Spark reads; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [child.getPath().getName() for child in store.listStatus(folder)] if store.exists(folder) else []


def _batches_since_merge(spark: SparkSession, path: str, block: int) -> tuple[int | None, list[int]]:
    """The batch that merged a block last, and the batches that changed it since."""
    merged, changed = ([int(name.removeprefix("batch_id=")) for name in _children(spark, f"{path}/block={block}/merged={kind}")
                        if name.startswith("batch_id=")] for kind in ("true", "false"))
    last = max(merged, default=None)
    return last, sorted(i for i in changed if last is None or i > last)


def _read(spark: SparkSession, path: str, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], StructType([*schema.fields, *_FOLDERS.fields]))
    return (spark.read.schema(StructType([*schema.fields, *_FOLDERS.fields])).option("basePath", path)
            .parquet(*(f"{path}/{folder}" for folder in folders)))


def read_changes(spark: SparkSession, path: str, schema: StructType, batch_id: int, blocks: list[int]) -> DataFrame:
    """The rows that one micro-batch gave to ``write_versions``, which named the ``blocks``."""
    folders = [f"block={block}/merged=false/batch_id={int(batch_id)}" for block in blocks]
    return _read(spark, path, schema, folders).select(*schema.fieldNames())


def latest_versions(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                    blocks: Iterable[int] | None = None) -> DataFrame:
    """The last version of every key written by ``write_versions``, in some blocks or in all."""
    if blocks is None:
        blocks = [int(name.removeprefix("block=")) for name in _children(spark, path) if name.startswith("block=")]
    folders = []
    for block in blocks:
        last, since = _batches_since_merge(spark, path, block)
        folders += [f"block={block}/merged=true/batch_id={last}"] if last is not None else []
        folders += [f"block={block}/merged=false/batch_id={i}" for i in since]
    return _read(spark, path, schema, folders).groupBy(*keys).agg(
        *(F.max_by(c, "batch_id").alias(c) for c in schema.fieldNames() if c not in keys)).select(*schema.fieldNames())
