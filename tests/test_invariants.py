"""Laws the analyses must obey on the sf0.01 tables, and results that must
not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.operators import journeys
from roadflow.sources.flow import scan_flow, scan_registry
from roadflow.functions.typing import has_car


def test_transitions_are_passages_minus_cars(spark, sf001):
    flow = scan_flow(spark, sf001)
    usable = flow.where(F.col("action_time").isNotNull() & has_car())
    expected = usable.count() - usable.select("car").distinct().count()
    tr = journeys.monitor_transitions(flow)
    assert tr.agg(F.sum("transitions")).first()[0] == expected
    for r in tr.groupBy("from_monitor").agg(F.sum("rate").alias("s")).collect():
        assert abs(r.s - 1) < 1e-9
