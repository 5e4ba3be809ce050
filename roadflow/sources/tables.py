"""Readers for the warehouse tables.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Every reader applies the table's declared schema, so
nothing is inferred, and returns a lazy DataFrame: filters and column
selections made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow import schemas

FLOW_TABLE = "monitor_flow_action"
REGISTRY_TABLE = "monitor_camera_info"
MESSAGE_TABLE = "road_realtime_log"
TASK_TABLE = "traffic_task"

DECLARED = {
    FLOW_TABLE: schemas.RAW_FLOW_SCHEMA,
    REGISTRY_TABLE: schemas.RAW_REGISTRY_SCHEMA,
    MESSAGE_TABLE: schemas.MESSAGE_SCHEMA,
    TASK_TABLE: schemas.TASK_SCHEMA,
}


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, warehouse: str, table: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(schema or DECLARED[table]).parquet(table_path(warehouse, table))


def read_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read a catalog (metastore) table and bind it to the declared schema by name."""
    declared = DECLARED[table]
    return spark.table(name).select(*[f"`{f.name}`" for f in declared.fields]).to(declared)


def read_jdbc_table(spark: SparkSession, url: str, table: str, dbtable: str | None = None,
                    predicates: str | None = None, properties: dict | None = None) -> DataFrame:
    """Read a table from a relational store.

    ``predicates`` is an optional SQL condition; Spark pushes it into the
    query sent to the store, so only matching rows travel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if predicates:
        df = df.where(predicates)
    declared = DECLARED[table]
    return df.select(*[f.name for f in declared.fields]).to(declared)


def stream_path(warehouse: str, table: str) -> str:
    """A pattern a file stream can watch, on any store: it matches the table
    alone, whether that is a folder or a single file."""
    return f"{warehouse.rstrip('/')}/{table}.parque[t]"
