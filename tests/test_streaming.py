"""Stream jobs: final results equal the batch reference over the whole
message log, also when the stream is stopped part way and restarted."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.streaming import jobs as stream_jobs
from roadflow.streaming.sinks import latest_versions, read_batches, write_batch, write_versions
from roadflow.streaming.source import read_message_stream
from roadflow.sources.flow import scan_flow, scan_registry
from tests.conftest import assert_matches, duck_for


def _split_log(folder: str, source: str) -> tuple[str, list[str]]:
    """Copy the message log into one file per pair of topic partitions."""
    out = tempfile.mkdtemp(prefix="roadflow-log-")
    files = []
    for i, parts in enumerate([(0, 1), (2, 3), (4, 5)]):
        path = os.path.join(out, f"part-{i}.parquet")
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}/road_realtime_log.parquet') "
                   f"WHERE kafka_partition IN {parts}) TO '{path}' (FORMAT parquet)")
        files.append(path)
    return out, files


def _stage(files: list[str], count: int) -> str:
    """A watched folder holding the first ``count`` files (links, not copies)."""
    watched = tempfile.mkdtemp(prefix="roadflow-watch-")
    for f in files[:count]:
        os.symlink(f, os.path.join(watched, os.path.basename(f)))
    return watched


def _add(watched: str, files: list[str]) -> None:
    for f in files:
        target = os.path.join(watched, os.path.basename(f))
        if not os.path.exists(target):
            os.symlink(f, target)


def test_ingest_restart_is_exactly_once(spark, sf001):
    _, files = _split_log(tempfile.mkdtemp(), sf001)
    watched = _stage(files, 1)
    run = tempfile.mkdtemp(prefix="roadflow-run-")
    for count in (1, 2, 3, 3):
        _add(watched, files[:count])
        query = stream_jobs.ingest_passages(
            read_message_stream(spark, watched, max_files_per_trigger=1),
            f"{run}/passages", f"{run}/rejects", f"{run}/checkpoint", "available_now")
        query.awaitTermination()
    result = read_batches(spark, f"{run}/passages", schemas.STREAM_PASSAGE_SCHEMA)
    assert_matches(result, duck_for(sf001), stream_jobs.STREAM_INGEST_PASSAGES_SQL)
    rejects = read_batches(spark, f"{run}/rejects", stream_jobs.REJECT_SCHEMA)
    total = duck_for(sf001).sql("SELECT count(*) FROM road_realtime_log").fetchall()[0][0]
    assert result.count() + rejects.count() == total


def test_replayed_batch_replaces_its_output(spark):
    run = tempfile.mkdtemp(prefix="roadflow-run-")
    df = spark.range(5).toDF("v")
    write_batch(df, run, 3)
    write_batch(df, run, 3)
    assert spark.read.parquet(run).count() == 5


def test_sliding_speed_restart_matches_batch(spark, sf001):
    _, files = _split_log(tempfile.mkdtemp(), sf001)
    watched = _stage(files, 1)
    run = tempfile.mkdtemp(prefix="roadflow-run-")
    for count in (1, 3):
        _add(watched, files[:count])
        stream_jobs.sliding_speed(read_message_stream(spark, watched), f"{run}/changes",
                                  f"{run}/checkpoint", trigger="available_now").awaitTermination()
    result = stream_jobs.sliding_speed_result(spark, f"{run}/changes")
    assert_matches(result, duck_for(sf001), stream_jobs.SLIDING_AVG_SPEED_STREAM_SQL)


def test_every_batch_writes_the_means_it_changed(spark, sf0001):
    _, files = _split_log(tempfile.mkdtemp(), sf0001)
    watched = _stage(files, 1)
    run = tempfile.mkdtemp(prefix="roadflow-run-")
    for count in (1, 3):
        _add(watched, files[:count])
        stream_jobs.sliding_speed(read_message_stream(spark, watched, max_files_per_trigger=1), f"{run}/changes",
                                  f"{run}/checkpoint", trigger="available_now", means_path=f"{run}/means").awaitTermination()
    means = latest_versions(spark, f"{run}/means", stream_jobs.MEANS, stream_jobs.WINDOW_KEYS)
    con = duck_for(sf0001)
    assert_matches(means, con, stream_jobs.SLIDING_AVG_SPEED_STREAM_SQL)
    valid = con.sql(f"SELECT count(*) FROM ({stream_jobs.STREAM_INGEST_PASSAGES_SQL})").fetchall()[0][0]
    total = con.sql("SELECT count(*) FROM road_realtime_log").fetchall()[0][0]
    assert stream_jobs.bad_lines(spark, f"{run}/changes").first().bad_lines == total - valid > 0


def test_last_versions_come_from_merged_and_later_batches(spark):
    path = tempfile.mkdtemp(prefix="roadflow-versions-")
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]
    for i, rows in enumerate(batches + batches[-1:]):
        df = spark.createDataFrame(rows, "k string, v long").withColumn("t", F.lit("1970-01-01 05:00:00").cast("timestamp_ntz"))
        assert write_versions(df, path, min(i, 4), ["k", "t"], "t", merge_every=2) == [5]
    # the first batch is in the merged tables alone
    os.rename(f"{path}/block=5/merged=false/batch_id=0", f"{path}/_passed-0")
    found = latest_versions(spark, path, df.schema, ["k", "t"]).select("k", "v")
    assert sorted(map(tuple, found.collect())) == [("a", 5), ("b", 4), ("c", 3)]
    assert sorted(os.listdir(f"{path}/block=5/merged=true")) == ["batch_id=1", "batch_id=3"]


def test_a_batch_reads_only_the_hours_it_changes(spark):
    path = tempfile.mkdtemp(prefix="roadflow-versions-")
    hours = [spark.createDataFrame([("a", hour)], "k string, v long").withColumn(
        "t", F.timestamp_add("HOUR", F.col("v"), F.lit("2026-04-13 00:00:00").cast("timestamp_ntz"))) for hour in range(4)]
    blocks = [write_versions(df, path, i, ["k", "t"], "t")[0] for i, df in enumerate(hours)]
    assert blocks == list(range(blocks[0], blocks[0] + 4))
    recent = latest_versions(spark, path, hours[0].schema, ["k", "t"], [blocks[3], blocks[3] + 1])
    assert [r.v for r in recent.collect()] == [3]
    assert all(f"block={blocks[3]}/" in file for file in recent.inputFiles())
    assert latest_versions(spark, path, hours[0].schema, ["k", "t"], [blocks[3] + 9]).count() == 0


def test_speed_job_compares_with_the_stored_summary(spark, sf0001):
    run = tempfile.mkdtemp(prefix="roadflow-run-")
    for _ in range(2):
        assert_matches(stream_jobs.stream_speed_vs_usual_job(spark, sf0001, output=run), duck_for(sf0001),
                       stream_jobs.STREAM_SPEED_VS_USUAL_SQL)


def test_stream_monitor_counts_match_batch(spark, sf001):
    assert_matches(stream_jobs.stream_monitor_counts(spark, sf001), duck_for(sf001),
                   stream_jobs.STREAM_MONITOR_COUNTS_SQL)


def test_stream_silent_cameras_match_batch(spark, sf001):
    assert_matches(stream_jobs.stream_silent_cameras(spark, sf001), duck_for(sf001),
                   stream_jobs.STREAM_SILENT_CAMERAS_SQL)


def test_silent_hours_restart(spark, sf001):
    _, files = _split_log(tempfile.mkdtemp(), sf001)
    watched = _stage(files, 2)
    run = tempfile.mkdtemp(prefix="roadflow-run-")
    registry = scan_registry(spark, sf001)
    for count in (2, 3):
        _add(watched, files[:count])
        stream_jobs.camera_hours(read_message_stream(spark, watched), registry, f"{run}/changes",
                                 f"{run}/checkpoint", trigger="available_now").awaitTermination()
    result = stream_jobs.silent_hours(spark, f"{run}/changes", registry)
    assert_matches(result, duck_for(sf001), stream_jobs.STREAM_SILENT_CAMERAS_SQL)


def _message_file(spark, folder: str, name: str, lines: list[tuple[int, str]]) -> None:
    rows = [(0, offset, None, line) for offset, line in lines]
    spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _line(time: str, speed: int) -> str:
    # a made-up passage message for the test
    return f"{time[:10]}\t0101\t01234\tA123456\t{time}\t{speed}\t3\t02"


def test_watermark_drops_late_messages_but_default_keeps_them(spark):
    source = tempfile.mkdtemp(prefix="roadflow-src-")
    _message_file(spark, source, "a", [(0, _line("2026-04-13 10:00:00", 80)),
                                       (1, _line("2026-04-13 10:30:00", 60))])
    _message_file(spark, source, "b", [(2, _line("2026-04-13 09:00:00", 20))])
    early_windows = {}
    for watermark in (None, "1 minute"):
        watched = tempfile.mkdtemp(prefix="roadflow-watch-")
        run = tempfile.mkdtemp(prefix="roadflow-run-")
        for part in ("a", "b"):
            os.symlink(os.path.join(source, part), os.path.join(watched, part))
            stream_jobs.sliding_speed(
                read_message_stream(spark, f"{watched}/*"), f"{run}/changes",
                f"{run}/checkpoint", day=None, watermark=watermark,
                trigger="available_now").awaitTermination()
        out = stream_jobs.sliding_speed_result(spark, f"{run}/changes")
        early_windows[watermark] = out.where("window_start <= '2026-04-13 09:00:00'").count()
    assert early_windows[None] > 0
    assert early_windows["1 minute"] == 0
