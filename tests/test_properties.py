"""Analyses without a single exact answer, checked against exact
computations, and edge cases of ingestion, health and task parsing."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators import forecast
from roadflow.sinks import partitions
from roadflow.sources.flow import flow_rejects, scan_flow, type_flow
from roadflow.sources.lines import parse_messages


def test_forecast_beats_mean_baseline(spark, sf001):
    flow = scan_flow(spark, sf001).where("action_time IS NOT NULL")
    daily = {r[0]: r[1] for r in flow.groupBy(F.to_date("action_time")).count().collect()}
    last = max(day for day, n in daily.items() if 4 * n >= max(daily.values()))
    assert last < max(daily)  # the tables end with a few trips past midnight
    timed = flow.select("monitor_id", F.to_date("action_time").alias("day"),
                        F.hour("action_time").alias("hour"))
    days = timed.where(F.col("day") < last).select("day").distinct().count()
    train = (timed.where(F.col("day") < last).groupBy("monitor_id", "hour")
             .agg((F.count(F.lit(1)) / days).alias("baseline")))
    actual = (timed.where(F.col("day") == last).groupBy("monitor_id", "hour")
              .agg(F.count(F.lit(1)).alias("actual")))
    pred = forecast.hourly_volume_forecast(scan_flow(spark, sf001))
    joined = (pred.join(train, ["monitor_id", "hour"], "left").join(actual, ["monitor_id", "hour"], "left")
              .fillna(0.0, ["baseline", "actual"]))
    ours, base = joined.agg(F.sum(F.abs(F.col("predicted") - F.col("actual"))),
                            F.sum(F.abs(F.col("baseline") - F.col("actual")))).first()
    assert pred.where("predicted < 0").count() == 0
    assert pred.count() == 24 * pred.select("monitor_id").distinct().count()
    assert ours <= base


def test_typing_and_rejects(spark):
    # made-up malformed passages for the test
    data = [("2026-04-06", "0001", "1", "甲AB1234", "2026-04-06 08:00:00", " 58 ", "1", "01"),
            ("2026-02-30", "0001", "1", "x", "2026/04/06 08:00:00", "58.5", "1", "01"),
            ("2026-04-06", "0001", "1", "", "2026-04-06T08:00:00", "-1", None, None),
            (None, "0001", "1", None, None, None, "1", "01"),
            ("2026-04-06", "0001", "1", "y", "2026-04-06 08:00:00\n", "1O5", "1", "01")]
    raw = spark.createDataFrame(data, schemas.RAW_FLOW_SCHEMA)
    typed = type_flow(raw).collect()
    assert typed[0].speed == 58 and str(typed[0].action_time) == "2026-04-06 08:00:00"
    assert typed[1].date is None and typed[1].action_time is None and typed[1].speed is None
    assert typed[2].action_time is None and typed[2].speed is None and typed[2].car == ""
    assert typed[4].action_time is None
    reasons = [r.reason for r in flow_rejects(raw).collect()]
    assert reasons == ["date,action_time,speed", "action_time,speed", "action_time,speed"]


def test_message_parsing(spark):
    # made-up stream messages for the test
    good = "2026-04-13\t0101\t01234\t乙ABC123\t2026-04-13 08:15:00\t77\t3\t02"
    lines = [good, good + "\r", "2026-04-13\t0101\t01234", good.replace("\t77\t", "\t9x\t"),
             good.replace("08:15:00", "08.15"), "", good + "\textra", good.replace("0101", "")]
    rows = [(0, i, None, line) for i, line in enumerate(lines)]
    msgs = spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
    parsed = {r.kafka_offset: r for r in parse_messages(msgs).collect()}
    assert [o for o, r in sorted(parsed.items()) if r.valid] == [0, 1]
    assert parsed[1].area_id == "02" and parsed[0].car == "乙ABC123"
    assert parsed[2].reason == "field_count" and parsed[3].reason == "speed"
    assert parsed[4].reason == "action_time" and parsed[7].reason == "monitor_id"


def test_partition_reload_replaces_days(spark, sf0001):
    flow = scan_flow(spark, sf0001)
    path = tempfile.mkdtemp(prefix="roadflow-days-") + "/passages"
    for row in flow.select("date").distinct().collect():
        partitions.load_day(flow, path, row.date)
    partitions.load_day(flow, path, "2026-04-08")
    table = partitions.read_days(spark, path)
    assert table.exceptAll(flow).count() == 0 and flow.exceptAll(table).count() == 0


def test_observed_metrics_equal_aggregate(spark, sf0001):
    from roadflow.operators import quality
    from roadflow.sources.tables import FLOW_TABLE, read_table

    raw = read_table(spark, sf0001, FLOW_TABLE)
    observed, observation = quality.observe_flow_metrics(raw)
    observed.write.format("noop").mode("overwrite").save()
    direct = quality.flow_metrics(raw).first().asDict()
    got = observation.get
    assert got["rows"] == direct["rows"] and got["bad_speed_rows"] == direct["bad_speed_rows"]
    assert got["missing_car_rows"] == direct["missing_car_rows"]
    assert list(got["area_ids"]) == list(direct["area_ids"])


def test_values_containing(spark):
    from roadflow.operators import quality

    df = spark.createDataFrame([("abc",), ("xcx",), ("zzz",), (None,)], "v string")
    assert quality.values_containing(df, "v", "c").first()[0] == ["abc", "xcx"]


def test_area_road_sql_job_equals_dataframe_version(spark, sf0001):
    from roadflow.plans import batch, jobs

    via_sql = jobs.area_road_rank_sql_job(spark, sf0001)
    direct = batch.top_roads_per_area(spark, sf0001, 3)
    assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0


def test_catalog_table_reads_like_the_files(spark, sf0001):
    from roadflow.sources.tables import FLOW_TABLE, read_catalog_table, read_table

    files = read_table(spark, sf0001, FLOW_TABLE)
    name = "passages_for_catalog_test"
    files.write.mode("overwrite").saveAsTable(name)
    catalog = read_catalog_table(spark, name, FLOW_TABLE)
    assert catalog.schema == files.schema
    assert catalog.exceptAll(files).count() == 0 and files.exceptAll(catalog).count() == 0
