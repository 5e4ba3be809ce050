"""Small hand-made passage and registry tables with known answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import RAW_FLOW_SCHEMA, RAW_REGISTRY_SCHEMA
from roadflow.sources.flow import registry_pairs, type_flow

# event, monitor, camera, car, time, speed, road, area
GOLDEN_PASSAGES = [
    (1, "0001", "10001", "A", "2024-01-01 08:00:00", "60", "1", "01"),
    (2, "0002", "20001", "A", "2024-01-01 08:04:00", "61", "2", "01"),
    (3, "0002", "20001", "A", "2024-01-01 08:04:00", "90", "2", "01"),
    (4, "0004", "40001", "A", "2024-01-01 08:12:00", "91", "4", "02"),
    (5, "0001", "10002", "B", "2024-01-01 08:01:00", "120", "1", "01"),
    (6, "0002", "20001", "B", "2024-01-01 09:00:00", "30", "2", "01"),
    (7, "0009", "90001", "C_1", "2024-01-01 09:30:00", "100", "9", "02"),
    (8, "0004", "40001", "B", "2024-01-02 08:30:00", "91", "4", "02"),
]

GOLDEN_REGISTRY = [
    ("0001", "10001"), ("0001", "10002"), ("0002", "20001"),
    ("0002", "20002"), ("0003", "30001"), ("0004", "40001"),
]


def raw_flow(spark: SparkSession, rows) -> DataFrame:
    """Raw all-text passages; rows are (event, monitor, camera, car, time,
    speed, road, area) and the load date is taken from the time text."""
    data = [((t[:10] if t else None), m, c, car, t, s, r, a) for _, m, c, car, t, s, r, a in rows]
    return spark.createDataFrame(data, RAW_FLOW_SCHEMA)


def flow(spark: SparkSession, rows=GOLDEN_PASSAGES) -> DataFrame:
    return type_flow(raw_flow(spark, rows))


def registry(spark: SparkSession, rows=GOLDEN_REGISTRY) -> DataFrame:
    return registry_pairs(spark.createDataFrame(rows, RAW_REGISTRY_SCHEMA))


def events_of(df: DataFrame, rows=GOLDEN_PASSAGES) -> list[int]:
    """Map result rows back to fixture event ids by (monitor, camera, car, time, speed)."""
    index = {}
    for e, m, c, car, t, s, *_ in rows:
        index.setdefault((m, c, car, t, int(s)), []).append(e)
    found = []
    for r in df.collect():
        key = (r.monitor_id, r.camera_id, r.car, str(r.action_time), r.speed)
        found.append(index[key].pop(0))
    return sorted(found)
