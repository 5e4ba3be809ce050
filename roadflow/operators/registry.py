"""Repair of the camera registry from what cameras report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.sources.flow import FLOW_CTE_SQL


def full_camera_id(camera_id: Column) -> Column:
    """Camera ids have five digits; shorter ones have lost their leading zeros."""
    return F.when(camera_id.rlike(r"\A[0-9]{1,4}\z"), F.lpad(camera_id, 5, "0")).otherwise(camera_id)


def repaired_registry(flow: DataFrame, registry: DataFrame) -> DataFrame:
    """Every camera that the registry or a passage names, once, with its passages.

    ``source`` tells whether the registry held the camera as it is
    (``registered``), only without its leading zeros (``restored``) or not at
    all (``added``). Passages are counted before they meet the registry.
    """
    full = full_camera_id(F.col("camera_id"))
    entered = registry.select("monitor_id", full.alias("full_id"), full.eqNullSafe(F.col("camera_id")).alias("as_is"),
                              F.lit(0).cast("bigint").alias("n"))
    seen = flow.groupBy("monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("n")).select(
        "monitor_id", full.alias("full_id"), F.lit(None).cast("boolean").alias("as_is"), "n")
    return (entered.unionByName(seen).groupBy("monitor_id", F.col("full_id").alias("camera_id"))
            .agg(F.max("as_is").alias("as_is"), F.sum("n").alias("passages"))
            .select("monitor_id", "camera_id",
                    F.when(F.col("as_is"), "registered").when(~F.col("as_is"), "restored").otherwise("added").alias("source"),
                    "passages"))


# Reference SQL (DuckDB) stating the result, for the tests.
REPAIRED_REGISTRY_SQL = f"""WITH {FLOW_CTE_SQL},
named AS (SELECT monitor_id, camera_id, 'r' AS origin FROM monitor_camera_info
          UNION ALL SELECT monitor_id, camera_id, 'p' FROM flow),
padded AS (SELECT *, CASE WHEN regexp_full_match(camera_id, '[0-9]{{1,4}}') THEN lpad(camera_id, 5, '0') ELSE camera_id END AS full_id
           FROM named)
SELECT monitor_id, full_id AS camera_id,
       CASE WHEN count(*) FILTER (origin = 'r' AND full_id IS NOT DISTINCT FROM camera_id) > 0 THEN 'registered'
            WHEN count(*) FILTER (origin = 'r') > 0 THEN 'restored' ELSE 'added' END AS source,
       CAST(count(*) FILTER (origin = 'p') AS BIGINT) AS passages
FROM padded GROUP BY 1, 2"""
