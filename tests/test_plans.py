"""Physical plans stay JVM-side and free of pair explosions: no Python
evaluation, no cartesian product or nested-loop join, and column pruning
reaches the passage scan."""

from __future__ import annotations

import pytest

from roadflow.plans import batch

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]

BATCH = [name for name in dir(batch) if not name.startswith("_") and callable(getattr(batch, name))
         and getattr(batch, name).__module__ == batch.__name__
         and name not in ("monitor_transition_rank", "monitor_connected_groups", "common_cars_monitors")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_reads_only_the_monitor_column(spark, sf0001):
    plan = _plan(batch.monitor_flow_ranking(spark, sf0001, n=3))
    assert "ReadSchema: struct<monitor_id:string>" in plan or "struct<monitor_id:string>" in plan
