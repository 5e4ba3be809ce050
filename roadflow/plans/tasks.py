"""Task-driven reports: run an analysis for every task of a type.

Tasks are few and their date ranges short, while passages are many. So the
passages are first reduced per day (seen camera pairs, monitor counts, road
counts), each task is expanded into the days of its range that hold data,
and the two are joined on the day: an equi-join of two small tables instead
of a range join against the passages, and one job for all tasks instead of
one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.operators import health
from roadflow.schemas import RESULT_SCHEMAS
from roadflow.session import checkpointed, new_run_dir
from roadflow.sinks.results import append_rows
from roadflow.sources import flow as flow_source
from roadflow.sources.flow import FLOW_CTE_SQL, REGISTRY_CTE_SQL
from roadflow.sources.tables import TASK_TABLE, read_jdbc_table, read_table
from roadflow.sources.tasks import TASK_PARAMS_SQL, parse_task_params, runnable_tasks, task_days

DEFAULT_ROAD_TOP = 3


def _params(spark: SparkSession, warehouse: str) -> DataFrame:
    return parse_task_params(read_table(spark, warehouse, TASK_TABLE))


def _dated(flow: DataFrame) -> DataFrame:
    return (flow.where(F.col("action_time").isNotNull())
            .withColumn("day", F.to_date("action_time")))


def _days_of(runnable: DataFrame, dated: DataFrame) -> DataFrame:
    """Task days clipped to the first and last day with passages."""
    span = dated.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    return task_days(runnable, span["first"], span["last"])


def task_params(spark: SparkSession, warehouse: str) -> DataFrame:
    return _params(spark, warehouse)


def task_param_job(spark: SparkSession, warehouse: str, task_id: int = 1, jdbc_url: str | None = None,
                   properties: dict | None = None) -> DataFrame:
    """One task's parsed parameters; the id filter is pushed into the table scan.

    With ``jdbc_url`` (and the driver's ``properties``) the task table of a
    relational store is read instead of the warehouse's.
    """
    if jdbc_url:
        tasks = read_jdbc_table(spark, jdbc_url, TASK_TABLE, predicates=f"task_id = {int(task_id)}", properties=properties)
    else:
        tasks = read_table(spark, warehouse, TASK_TABLE).where(F.col("task_id") == F.lit(int(task_id)))
    return parse_task_params(tasks).select("task_id", "start_date", "end_date", "top_num",
                                           "area_name", "param_ok")


def health_reports(flow: DataFrame, registry: DataFrame, params: DataFrame) -> DataFrame:
    """The reporting-monitor health report for every runnable health task."""
    runnable = runnable_tasks(params, "monitor_state")
    dated = _dated(flow)
    seen_per_day = health.seen_pairs(dated, ["day"])
    seen = (seen_per_day.join(_days_of(runnable, dated).select("task_id", "day"), "day")
            .select("task_id", *health.PAIR).distinct())
    return health.reporting_health_by(seen, registry, ["task_id"], runnable.select("task_id"))


def _save(report: DataFrame, table: str, output: str | None) -> DataFrame:
    """Append a report's rows, each with its own task id, to their result table."""
    report = checkpointed(report)
    rows = report.select(*(F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMAS[table].fields))
    append_rows(rows, output or new_run_dir(report.sparkSession, "task_reports"), table)
    return report


def task_health_report(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Report on every health task and append the reports to ``monitor_state``."""
    return _save(health_reports(flow_source.scan_flow(spark, warehouse), flow_source.scan_registry(spark, warehouse),
                                _params(spark, warehouse)), "monitor_state", output)


def topn_monitor_flows(flow: DataFrame, params: DataFrame) -> DataFrame:
    """For every runnable top-N flow task, its top_num busiest monitors in range."""
    runnable = runnable_tasks(params, "topn_monitor_flow").where(F.col("top_num").isNotNull())
    dated = _dated(flow)
    daily = dated.groupBy("day", "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    per_task = (daily.join(_days_of(runnable, dated).select("task_id", "day", "top_num"), "day")
                .groupBy("task_id", "top_num", "monitor_id")
                .agg(F.sum("n").cast("bigint").alias("car_count")))
    w = Window.partitionBy("task_id").orderBy(F.desc("car_count"), F.asc("monitor_id"))
    return (per_task.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= F.col("top_num"))
            .select("task_id", "monitor_id", "car_count", "rank"))


def task_topn_monitor_flow(spark: SparkSession, warehouse: str, output: str | None = None) -> DataFrame:
    """Rank monitors for every top-N task and append them to ``topn_monitor_car_count``."""
    return _save(topn_monitor_flows(flow_source.scan_flow(spark, warehouse), _params(spark, warehouse)),
                 "topn_monitor_car_count", output)


def area_road_ranks(flow: DataFrame, params: DataFrame) -> DataFrame:
    """For every runnable road-ranking task, the top roads per area in range, ties kept."""
    runnable = (runnable_tasks(params, "area_road_rank")
                .withColumn("k", F.coalesce("top_num", F.lit(DEFAULT_ROAD_TOP).cast("bigint"))))
    dated = _dated(flow)
    daily = (dated.where(F.col("area_id").isNotNull() & F.col("road_id").isNotNull())
             .groupBy("day", "area_id", "road_id").agg(F.count(F.lit(1)).alias("n")))
    per_task = (daily.join(_days_of(runnable, dated).select("task_id", "day", "k"), "day")
                .groupBy("task_id", "k", "area_id", "road_id")
                .agg(F.sum("n").cast("bigint").alias("cnt")))
    w = Window.partitionBy("task_id", "area_id").orderBy(F.desc("cnt"))
    return (per_task.withColumn("rk", F.rank().over(w).cast("bigint"))
            .where(F.col("rk") <= F.col("k"))
            .select("task_id", "area_id", "road_id", "cnt", "rk"))


def task_area_road_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    return area_road_ranks(flow_source.scan_flow(spark, warehouse), _params(spark, warehouse))


# Reference SQL (DuckDB) stating each result, for the tests.
def _runnable_sql(task_type: str) -> str:
    return f"""params AS ({TASK_PARAMS_SQL}),
runnable AS (SELECT * FROM params WHERE task_type = '{task_type}' AND param_ok
             AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
{FLOW_CTE_SQL},
tp AS (SELECT r.*, f.monitor_id, f.camera_id, f.area_id, f.road_id FROM runnable r JOIN flow f
       ON f.action_time IS NOT NULL AND CAST(f.action_time AS DATE) BETWEEN r.start_date AND r.end_date)"""


TASK_HEALTH_REPORT_SQL = f"""WITH {_runnable_sql('monitor_state')}, {REGISTRY_CTE_SQL},
seen AS (SELECT DISTINCT task_id, monitor_id, camera_id FROM tp),
examined AS (SELECT s.task_id, g.monitor_id, g.camera_id
             FROM (SELECT DISTINCT task_id, monitor_id FROM seen) s
             JOIN registry g ON g.monitor_id = s.monitor_id),
flagged AS (SELECT e.*, EXISTS (SELECT 1 FROM seen x WHERE x.task_id = e.task_id
                                AND x.monitor_id = e.monitor_id AND x.camera_id = e.camera_id) AS is_seen
            FROM examined e),
per_monitor AS (
  SELECT task_id, monitor_id, count(*) FILTER (WHERE is_seen) AS seen_c,
         count(*) FILTER (WHERE NOT is_seen) AS silent_c,
         monitor_id || ':' || array_to_string(list_sort(list(camera_id) FILTER (WHERE NOT is_seen)), ',') AS text
  FROM flagged GROUP BY task_id, monitor_id),
rep AS (
  SELECT task_id, count(*) FILTER (WHERE silent_c = 0) AS nm, sum(seen_c) AS nc,
         count(*) FILTER (WHERE silent_c > 0) AS am, sum(silent_c) AS ac,
         string_agg(text, '~~~' ORDER BY monitor_id) FILTER (WHERE silent_c > 0) AS infos
  FROM per_monitor GROUP BY task_id)
SELECT r.task_id, CAST(coalesce(nm, 0) AS BIGINT) AS normal_monitor_count,
       CAST(coalesce(nc, 0) AS BIGINT) AS normal_camera_count,
       CAST(coalesce(am, 0) AS BIGINT) AS abnormal_monitor_count,
       CAST(coalesce(ac, 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(infos, '') AS abnormal_monitor_camera_infos
FROM runnable r LEFT JOIN rep ON rep.task_id = r.task_id"""

TASK_TOPN_MONITOR_FLOW_SQL = f"""WITH {_runnable_sql('topn_monitor_flow')},
counts AS (SELECT task_id, top_num, monitor_id, count(*) AS car_count FROM tp
           WHERE top_num IS NOT NULL GROUP BY ALL),
ranked AS (SELECT task_id, monitor_id, CAST(car_count AS BIGINT) AS car_count, top_num,
                  CAST(row_number() OVER (PARTITION BY task_id ORDER BY car_count DESC, monitor_id)
                       AS BIGINT) AS rank FROM counts)
SELECT task_id, monitor_id, car_count, rank FROM ranked WHERE rank <= top_num"""

TASK_AREA_ROAD_RANK_SQL = f"""WITH {_runnable_sql('area_road_rank')},
counts AS (SELECT task_id, coalesce(top_num, 3) AS k, area_id, road_id, count(*) AS cnt FROM tp
           WHERE area_id IS NOT NULL AND road_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT task_id, area_id, road_id, CAST(cnt AS BIGINT) AS cnt, k,
                  CAST(rank() OVER (PARTITION BY task_id, area_id ORDER BY cnt DESC) AS BIGINT) AS rk
           FROM counts)
SELECT task_id, area_id, road_id, cnt, rk FROM ranked WHERE rk <= k"""

TASK_PARAM_JOB_SQL = f"""SELECT task_id, start_date, end_date, top_num, area_name, param_ok
FROM ({TASK_PARAMS_SQL}) p WHERE task_id = 1"""
