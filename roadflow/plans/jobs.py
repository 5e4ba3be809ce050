"""End-to-end jobs: read the warehouse, run an analysis, write its result.

Each job writes to ``output`` (a folder, catalog database or JDBC URL
according to ``fmt``, with the writer's ``options``, such as a database
driver and user); by default a fresh folder of its own under the shared
folder the cluster names in ``spark.checkpoint.dir``. The returned DataFrame
holds the rows that this run added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import health, journeys, registry, sampling, speed, vehicles, volume
from roadflow.schemas import FLOW_FIELDS
from roadflow.session import checkpointed, new_run_dir
from roadflow.sinks import partitions, results
from roadflow.sources import flow as flow_source
from roadflow.sources.lines import PARSE_FLOW_LINES_SQL, parse_messages, rejected_messages, valid_passages
from roadflow.sources.tables import FLOW_TABLE, MESSAGE_TABLE, REGISTRY_TABLE, read_table

REJECTS_TABLE = "monitor_flow_rejects"


def _target(spark: SparkSession, output: str | None, job: str) -> str:
    return output if output is not None else new_run_dir(spark, job)


def _append(spark: SparkSession, df: DataFrame, table: str, task_id: int, output: str | None,
            job: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    rows = checkpointed(results.stamp(df, table, task_id))
    results.append_rows(rows, _target(spark, output, job), table, fmt, options)
    return rows


def health_report_job(spark: SparkSession, warehouse: str, task_id: int = 1,
                      output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The daily health job: report on monitors that recorded traffic and
    append one row to ``monitor_state``, even when nothing is faulty."""
    report = health.health_summary(flow_source.scan_flow(spark, warehouse),
                                   flow_source.scan_registry(spark, warehouse),
                                   only_reporting=True)
    return _append(spark, report, "monitor_state", task_id, output, "health_report_job", fmt, options)


def monitor_flow_count_job(spark: SparkSession, warehouse: str, task_id: int = 1,
                           output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Rank every monitor by passages and append the ranking."""
    ranking = volume.monitor_flow_ranking(flow_source.scan_flow(spark, warehouse))
    return _append(spark, ranking, "topn_monitor_car_count", task_id, output,
                   "monitor_flow_count_job", fmt, options)


def top_monitor_detail_job(spark: SparkSession, warehouse: str, task_id: int = 1, n: int = 3,
                           output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Append every passage at the n busiest monitors."""
    rows = volume.top_monitor_passages(flow_source.scan_flow(spark, warehouse), n)
    return _append(spark, rows, "topn_monitor_detail_info", task_id, output,
                   "top_monitor_detail_job", fmt, options)


def high_speed_detail_job(spark: SparkSession, warehouse: str, task_id: int = 1, n: int = 3,
                          k: int = 10, output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Append the k fastest passages at each of the n fastest monitors."""
    rows = speed.fastest_passages(flow_source.scan_flow(spark, warehouse), n, k)
    return _append(spark, rows, "top10_speed_detail", task_id, output, "high_speed_detail_job", fmt, options)


def car_track_job(spark: SparkSession, warehouse: str, task_id: int = 1,
                  output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Append every car's route."""
    tracks = journeys.car_tracks(flow_source.scan_flow(spark, warehouse))
    return _append(spark, tracks, "car_track", task_id, output, "car_track_job", fmt, options)


def random_extract_job(spark: SparkSession, warehouse: str, task_id: int = 1, n: int = 100,
                       seed: int = 0, output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Append the hour-stratified sample of n passages."""
    sample = sampling.hourly_sample(flow_source.scan_flow(spark, warehouse), n, seed)
    return _append(spark, sample, "random_extract_car", task_id, output, "random_extract_job", fmt, options)


def collision_job(spark: SparkSession, warehouse: str, area_a: str = "01",
                  area_b: str = "02") -> DataFrame:
    """Cars seen in both areas, returned for display."""
    return journeys.common_cars_areas(flow_source.scan_flow(spark, warehouse), area_a, area_b)


def monitor_flow_rate_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Moves between consecutive monitors, largest first, for display."""
    return (journeys.monitor_transitions(flow_source.scan_flow(spark, warehouse))
            .orderBy("transitions", ascending=False))


RESULT_JOBS = {
    "monitor_state": health_report_job,
    "topn_monitor_car_count": monitor_flow_count_job,
    "topn_monitor_detail_info": top_monitor_detail_job,
    "top10_speed_detail": high_speed_detail_job,
    "car_track": car_track_job,
    "random_extract_car": random_extract_job,
}


def result_table_write(spark: SparkSession, warehouse: str, table: str = "topn_monitor_car_count", task_id: int = 1,
                       output: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Run the analysis that belongs to a result table and append its rows there."""
    return RESULT_JOBS[table](spark, warehouse, task_id=task_id, output=output, fmt=fmt, options=options)


def flow_rejects(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Quarantine raw passages whose present date, time or speed text fails
    typing, with the reason, and return the quarantined rows."""
    location = _target(spark, output, "flow_rejects")
    rejects = checkpointed(flow_source.flow_rejects(read_table(spark, warehouse, FLOW_TABLE)))
    results.append_rows(rejects, location, REJECTS_TABLE)
    return rejects


def flow_partition_load(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Load typed passages into a day-partitioned table, then load every day
    again: a reload replaces the day, so each row is there once."""
    path = _target(spark, output, "flow_partition_load") + "/passages"
    for _ in range(2):
        partitions.load_days(flow_source.scan_flow(spark, warehouse), path)
    return partitions.read_days(spark, path)


def merge_stream_log(spark: SparkSession, warehouse: str, passages_path: str, rejects_path: str) -> DataFrame:
    """Add the stored messages' passages to a day-partitioned table and return those added.

    Redelivered messages and passages that the table already holds add
    nothing, so a merge can be repeated. Invalid messages are written to
    ``rejects_path``, replacing those of the merge before.
    """
    parsed = parse_messages(read_table(spark, warehouse, MESSAGE_TABLE))
    rejected_messages(parsed).write.mode("overwrite").parquet(rejects_path)
    return partitions.merge_passages(valid_passages(parsed), passages_path)


def stream_log_merge_job(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Load the passage table by day, merge the stream log into it twice and
    return the table; the second merge finds nothing to add."""
    location = _target(spark, output, "stream_log_merge_job")
    partitions.load_days(flow_source.scan_flow(spark, warehouse), f"{location}/passages")
    for _ in range(2):
        merge_stream_log(spark, warehouse, f"{location}/passages", f"{location}/message_rejects")
    return partitions.read_days(spark, f"{location}/passages")


def update_daily_volume(spark: SparkSession, warehouse: str, location: str) -> DataFrame:
    """Merge the stream log into the passage table at ``location``, bring its
    daily figures up to date and return those that changed.

    Only the days that messages name are counted again, and only days whose
    figures changed are written. An update that was cut off is completed by the
    next one; otherwise a second one changes nothing.
    """
    merge_stream_log(spark, warehouse, f"{location}/passages", f"{location}/message_rejects")
    messages = valid_passages(parse_messages(read_table(spark, warehouse, MESSAGE_TABLE)))
    days = [r.day for r in messages.select(F.to_date("action_time").alias("day")).distinct().collect()]
    return partitions.update_figures(spark, f"{location}/passages", f"{location}/daily_volume", days)


def daily_volume_update_job(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Publish the daily figures of the passage table, then update them from the
    stream log and return the changes."""
    location = _target(spark, output, "daily_volume_update_job")
    flow = flow_source.scan_flow(spark, warehouse)
    partitions.load_days(flow, f"{location}/passages")
    partitions.write_figures(volume.monitor_daily_volume(flow), f"{location}/daily_volume")
    return update_daily_volume(spark, warehouse, location)


def traffic_report_job(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Write the traffic report per road, with subtotals per area and day and the total."""
    path = _target(spark, output, "traffic_report_job") + "/traffic_report"
    volume.traffic_report(flow_source.scan_flow(spark, warehouse)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registry_repair_job(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Write a corrected camera registry beside the one in use."""
    path = _target(spark, output, "registry_repair_job") + "/monitor_camera_info_repaired"
    registry.repaired_registry(flow_source.scan_flow(spark, warehouse), flow_source.scan_registry(spark, warehouse)
                               ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vehicle_registry_job(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Write the table of all vehicles, and apart from it the plates that can't be read."""
    location = _target(spark, output, "vehicle_registry_job")
    flow = flow_source.scan_flow(spark, warehouse)
    vehicles.vehicle_registry(flow).write.mode("overwrite").parquet(f"{location}/vehicles")
    vehicles.unreadable_plates(flow).write.mode("overwrite").parquet(f"{location}/unreadable_plates")
    return spark.read.parquet(f"{location}/vehicles")


# The top-3 roads per area query as the SQL program submits it.
AREA_ROAD_RANK_QUERY = """
WITH counts AS (
  SELECT area_id, road_id, count(*) AS cnt
  FROM monitor_flow_action
  WHERE area_id IS NOT NULL AND road_id IS NOT NULL
  GROUP BY area_id, road_id)
SELECT area_id, road_id, cnt, CAST(rk AS BIGINT) AS rk
FROM (SELECT area_id, road_id, cnt, rank() OVER (PARTITION BY area_id ORDER BY cnt DESC) AS rk
      FROM counts) ranked
WHERE rk <= 3
"""


def area_road_rank_sql_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Expose typed passages and the registry as SQL views under their table
    names and answer the top-3 roads per area in SQL."""
    flow_source.scan_flow(spark, warehouse).createOrReplaceTempView(FLOW_TABLE)
    flow_source.scan_registry(spark, warehouse).createOrReplaceTempView(REGISTRY_TABLE)
    return spark.sql(AREA_ROAD_RANK_QUERY)


# Reference SQL (DuckDB) stating what each job writes, for the tests.
def _stamped(sql: str, columns: str) -> str:
    return f"SELECT CAST(1 AS BIGINT) AS task_id, {columns} FROM ({sql}) r"


HEALTH_REPORT_JOB_SQL = _stamped(health.HEALTH_SUMMARY_REPORTING_SQL, "r.*")
MONITOR_FLOW_COUNT_JOB_SQL = _stamped(volume.MONITOR_FLOW_RANKING_SQL, "monitor_id, car_count")
TOP_MONITOR_DETAIL_JOB_SQL = _stamped(volume.TOP_MONITOR_PASSAGES_SQL, "r.*")
HIGH_SPEED_DETAIL_JOB_SQL = _stamped(
    speed.FASTEST_PASSAGES_SQL, "date, monitor_id, camera_id, car, action_time, speed, road_id")
CAR_TRACK_JOB_SQL = _stamped(journeys.CAR_TRACKS_SQL, "date, car, car_track")
COLLISION_JOB_SQL = journeys.COMMON_CARS_AREAS_SQL
MONITOR_FLOW_RATE_JOB_SQL = journeys.MONITOR_TRANSITIONS_SQL
AREA_ROAD_RANK_SQL_JOB_SQL = volume.TOP_ROADS_PER_AREA_SQL
FLOW_REJECTS_SQL = flow_source.FLOW_REJECTS_SQL
FLOW_PARTITION_LOAD_SQL = flow_source.FLOW_SCAN_SQL
VEHICLE_REGISTRY_JOB_SQL = vehicles.VEHICLE_REGISTRY_SQL
_FIELDS = ", ".join(FLOW_FIELDS)
STREAM_LOG_MERGE_SQL = f"""WITH held AS ({flow_source.FLOW_SCAN_SQL}), sent AS ({PARSE_FLOW_LINES_SQL})
SELECT {_FIELDS} FROM held UNION ALL (SELECT DISTINCT {_FIELDS} FROM sent EXCEPT SELECT {_FIELDS} FROM held)"""

TRAFFIC_REPORT_JOB_SQL = volume.TRAFFIC_REPORT_SQL
REGISTRY_REPAIR_JOB_SQL = registry.REPAIRED_REGISTRY_SQL
DAILY_VOLUME_UPDATE_SQL = f"""WITH merged AS ({STREAM_LOG_MERGE_SQL}), held AS ({flow_source.FLOW_SCAN_SQL}),
old AS ({volume.daily_volume_sql("held")}), new AS ({volume.daily_volume_sql("merged")})
SELECT n.day, n.monitor_id, coalesce(o.passages, 0) AS old_passages, n.passages AS new_passages,
       coalesce(o.distinct_cars, 0) AS old_cars, n.distinct_cars AS new_cars
FROM new n LEFT JOIN old o ON n.day = o.day AND n.monitor_id = o.monitor_id WHERE n.passages > coalesce(o.passages, 0)"""
