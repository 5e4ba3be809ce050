"""Joins of large tables with small ones of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import checkpointed


def broadcast_if_small(df: DataFrame, most_rows: int = 50_000, most_bytes: int = 32 << 20) -> DataFrame:
    """``df`` computed once, and sent to all workers if it has few rows and little in them.

    A larger one is left to Spark, which shuffles both sides and splits hot keys.
    """
    df = checkpointed(df)
    rows, size = df.agg(F.count("*"), F.sum(F.length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if rows <= most_rows and (size or 0) <= most_bytes else df
