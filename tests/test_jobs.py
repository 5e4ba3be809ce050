"""Jobs that write, resume or choose their input, on rows worked out by hand."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import journeys, network, quality
from roadflow.operators.components import connected_components
from roadflow.plans import batch
from roadflow.session import tasks_for
from roadflow.sinks import partitions
from roadflow.streaming import jobs as stream_jobs


def passages(spark, rows):
    """Typed passages from (monitor, car, time, speed)."""
    df = spark.createDataFrame(rows, "monitor_id string, car string, action_time string, speed long")
    given = {"action_time": F.col("action_time").cast("timestamp_ntz"), "date": F.to_date("action_time"),
             "camera_id": F.lit("00001"), "road_id": F.lit("1"), "area_id": F.lit("01")}
    return df.select(*(given.get(f.name, F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schemas.FLOW_SCHEMA.fields))


def test_long_chain_is_one_group(spark):
    n = 3000
    # ids in a scrambled order, so that the smallest id isn't at an end
    links = spark.range(n - 1).select((F.col("id") * 7919 % n).alias("src"), ((F.col("id") + 1) * 7919 % n).alias("dst"))
    found = connected_components(links)
    assert found.count() == n
    assert [tuple(r) for r in found.select("component").distinct().collect()] == [(0,)]


def test_components_take_self_links_and_nulls(spark):
    links = spark.createDataFrame([("b", "b"), ("d", "c"), ("c", "a"), ("x", None), ("a", "c")], "src string, dst string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("a", "a"), ("b", "b"), ("c", "a"), ("d", "a")}
    assert connected_components(links.limit(0)).count() == 0


def test_rank_agrees_with_dense_solution(spark):
    import numpy as np

    rates = {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "c"): 1.0, ("d", "a"): 1.0}
    df = spark.createDataFrame([(*k, v) for k, v in rates.items()], "from_monitor string, to_monitor string, rate double")
    a = np.zeros((4, 4))
    for (src, dst), rate in rates.items():
        a["abcd".index(dst), "abcd".index(src)] = 0.85 * rate
    x = np.linalg.solve(np.eye(4) - a, np.full(4, 0.25))
    got = {r.monitor_id: r.score for r in network.transition_rank(df).collect()}
    assert [got[m] for m in "abcd"] == pytest.approx(x / x.sum(), rel=1e-4)


def test_travel_times_do_not_depend_on_the_session_zone(spark):
    # 02:30 doesn't exist in New York on this day
    rows = [("0001", "a", "2026-03-08 01:50:00", 50), ("0002", "a", "2026-03-08 02:30:00", 50),
            ("0003", "a", "2026-03-08 03:10:00", 50)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(tuple, journeys.transition_travel_times(passages(spark, rows)).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and len(found[0]) == 2


def test_one_of_two_monitors_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        batch.common_cars_monitors(spark, sf0001, monitor_a="0100")


def test_emptied_day_is_replaced_alone(spark):
    path = tempfile.mkdtemp(prefix="roadflow-days-")
    flow = passages(spark, [("0001", "a", "2026-04-07 08:00:00", 1), ("0001", "b", "2026-04-08 08:00:00", 2),
                            ("0001", "c", None, 3)])
    for day in ("2026-04-07", "2026-04-08", None):
        partitions.load_day(flow, path, day)
    assert sorted(r.car for r in partitions.read_days(spark, path).collect()) == ["a", "b", "c"]
    partitions.load_day(flow.where("car = 'b'"), path, "2026-04-07")
    partitions.load_day(flow.where("car = 'b'"), path, None)
    assert [r.car for r in partitions.read_days(spark, path).collect()] == ["b"]


def test_stream_job_goes_on_where_it_stopped(spark, sf0001):
    output = tempfile.mkdtemp(prefix="roadflow-stream-")
    first = stream_jobs.stream_monitor_counts(spark, sf0001, output=output).collect()
    files = sorted(glob.glob(f"{output}/changes/block=*/merged=*/batch_id=*"))
    again = stream_jobs.stream_monitor_counts(spark, sf0001, output=output).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(glob.glob(f"{output}/changes/block=*/merged=*/batch_id=*")) == files and files


def test_more_rows_are_dealt_to_more_tasks(spark):
    assert tasks_for(spark.range(1000), 10) == 100
    assert tasks_for(spark.range(10), 10) == spark.sparkContext.defaultParallelism


def test_grouped_copies_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "tasks_for", lambda raw: 37)
    row = ("2026-04-07", "0001", "00001", None, "2026-04-07 08:00:00", "50", "1", "01")
    copies = quality.duplicate_passages(spark.createDataFrame([row] * 3 + [("2026-04-08", *row[1:])], schemas.RAW_FLOW_SCHEMA))
    assert [tuple(r) for r in copies.collect()] == [("0001", "00001", 4, 2)]
    assert ", 37), REPARTITION_BY_NUM" in copies._jdf.queryExecution().executedPlan().toString()
