"""Journeys: cars seen in two places, routes, and moves between monitors.

A car's passages are ordered by (action_time, monitor_id, camera_id). A
very frequent plate (a fleet car, or a placeholder plate) must not put its
whole history into one task, so ordered work is split into buckets of ten
minutes per car. Within a bucket the work is a window or a sorted collect;
across buckets only one summary row per bucket moves (its first and last
passage, or its route fragment), and buckets are linked in time order per car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.typing import epoch_seconds, has_car
from roadflow.sources.flow import FLOW_CTE_SQL

ARROW = "-->"
BUCKET_MINUTES = 10
BUCKET = ["day", "slot"]


def common_cars(flow: DataFrame, key: str, a: str | Column, b: str | Column) -> DataFrame:
    """Distinct cars with a passage where ``key`` equals a and one where it equals b.

    One aggregation per car instead of two distinct sets and an
    intersection; equal a and b give every car seen there. The values may
    be literals or scalar columns.
    """
    k = F.col(key)
    a_value = a if isinstance(a, Column) else F.lit(a)
    b_value = b if isinstance(b, Column) else F.lit(b)
    return (flow.where(has_car() & ((k == a_value) | (k == b_value))).groupBy("car")
            .agg(F.max(k == a_value).alias("in_a"), F.max(k == b_value).alias("in_b"))
            .where(F.col("in_a") & F.col("in_b")).select("car"))


def common_cars_areas(flow: DataFrame, area_a: str = "01", area_b: str = "02") -> DataFrame:
    return common_cars(flow, "area_id", area_a, area_b)


def common_cars_monitors(flow: DataFrame, monitor_a: str | Column,
                         monitor_b: str | Column) -> DataFrame:
    return common_cars(flow, "monitor_id", monitor_a, monitor_b)


def common_cars_all_area_pairs(flow: DataFrame) -> DataFrame:
    """Cars shared by every pair of areas.

    Each car is reduced to its sorted set of areas; cars are then counted
    per distinct area set, which is a small table, and only those sets are
    expanded into area pairs. No per-car pair list is ever built.
    """
    per_car = (flow.where(has_car() & F.col("area_id").isNotNull())
               .groupBy("car").agg(F.sort_array(F.collect_set("area_id")).alias("areas")))
    per_set = (per_car.where(F.size("areas") > 1).groupBy("areas")
               .agg(F.count(F.lit(1)).alias("cars")))
    firsts = per_set.select("areas", "cars", F.posexplode("areas").alias("i", "area_a"))
    pairs = firsts.select("area_a", "cars", F.explode(
        F.slice("areas", F.col("i") + 2, F.size("areas"))).alias("area_b"))
    return (pairs.groupBy("area_a", "area_b")
            .agg(F.sum("cars").cast("bigint").alias("cars")))


def car_passages(flow: DataFrame) -> DataFrame:
    """Passages usable for routes: a time and a usable plate, with their bucket."""
    return (flow.where(F.col("action_time").isNotNull() & has_car())
            .select("car", "action_time", "monitor_id", "camera_id",
                    F.to_date("action_time").alias("day"),
                    F.floor((F.hour("action_time") * 60 + F.minute("action_time")) / BUCKET_MINUTES)
                    .cast("int").alias("slot")))


# Separates the fields of a route point's sort key; it sorts below every
# character of a time, monitor id or camera id.
_KEY_SEPARATOR = "\u0001"


def _point_key() -> Column:
    """A route point as one string whose code-point order is the order of
    (action_time, monitor_id, camera_id); strings sort much faster than
    structs inside an array."""
    return F.concat(F.col("action_time").cast("string"), F.lit(_KEY_SEPARATOR),
                    F.coalesce("monitor_id", F.lit("")), F.lit(_KEY_SEPARATOR),
                    F.coalesce("camera_id", F.lit("")))


def _key_monitor(key: Column) -> Column:
    return F.substring_index(F.substring_index(key, _KEY_SEPARATOR, 2), _KEY_SEPARATOR, -1)


def car_tracks(flow: DataFrame, per_day: bool = False) -> DataFrame:
    """Each car's monitors in time order joined by ``-->``, with its first date and length.

    Fragments are built per car and bucket and then joined per car, or per
    (car, day) when ``per_day`` is set.
    """
    fragments = (car_passages(flow).groupBy("car", *BUCKET)
                 .agg(F.sort_array(F.collect_list(_point_key())).alias("points"))
                 .select("car", *BUCKET,
                         F.array_join(F.transform("points", _key_monitor), ARROW).alias("fragment"),
                         F.size("points").alias("steps")))
    keys = ["car", "day"] if per_day else ["car"]
    parts = F.sort_array(F.collect_list(F.struct(*BUCKET, "fragment", "steps")))
    return (fragments.groupBy(*keys).agg(parts.alias("parts"))
            .select(F.col("parts")[0]["day"].alias("date"), "car",
                    F.array_join(F.transform("parts", lambda p: p["fragment"]), ARROW)
                    .alias("car_track"),
                    F.aggregate("parts", F.lit(0).cast("bigint"),
                                lambda acc, p: acc + p["steps"]).alias("steps")))


def consecutive(passages: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Every row and the next one with equal ``keys``, as structs ``here`` and
    ``next`` of the ``order`` columns, the first of which is never null.

    Pairs inside a bucket come from ``lead`` over that bucket. The same
    windowed rows give each bucket's first and last row, which link it to the
    next bucket, so the passages are read and shuffled once for both.
    """
    inside = Window.partitionBy(*keys, *BUCKET).orderBy(*order)
    rows = passages.select(*keys, *BUCKET, *order, *(F.lead(c).over(inside).alias(f"next_{c}") for c in order),
                           (F.row_number().over(inside) == 1).alias("first"))
    last = F.col(f"next_{order[0]}").isNull()
    here = F.struct(*order)
    ends = (rows.where(F.col("first") | last).groupBy(*keys, *BUCKET)
            .agg(F.min(here).alias("first"), F.max(here).alias("last")))
    across = ends.select(*keys, F.col("last").alias("here"),
                         F.lead("first").over(Window.partitionBy(*keys).orderBy(*BUCKET)).alias("next"))
    following = F.struct(*(F.col(f"next_{c}").alias(c) for c in order))
    return (rows.where(~last).select(*keys, here.alias("here"), following.alias("next"))
            .unionByName(across.where(F.col("next").isNotNull())))


def transitions(flow: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every pair of consecutive passages of a car: from/to monitor and both
    times, after the columns to ``keep`` (the car, if wanted)."""
    pairs = consecutive(car_passages(flow), ["car"], ["action_time", "monitor_id", "camera_id"])
    return pairs.select(*keep, F.col("here.monitor_id").alias("from_monitor"), F.col("next.monitor_id").alias("to_monitor"),
                        F.col("here.action_time").alias("from_time"), F.col("next.action_time").alias("to_time"))


def monitor_transitions(flow: DataFrame) -> DataFrame:
    """Moves between consecutive monitors with counts and share of departures."""
    counts = (transitions(flow).groupBy("from_monitor", "to_monitor")
              .agg(F.count(F.lit(1)).alias("transitions")))
    leaving = F.sum("transitions").over(Window.partitionBy("from_monitor"))
    return counts.withColumn("rate", F.col("transitions") / leaving)


def transition_travel_times(flow: DataFrame) -> DataFrame:
    """Count, mean, least and greatest seconds between consecutive monitors."""
    gap = epoch_seconds("to_time") - epoch_seconds("from_time")
    return (transitions(flow).withColumn("gap", gap)
            .groupBy("from_monitor", "to_monitor")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.avg("gap").alias("avg_seconds"),
                 F.min("gap").cast("bigint").alias("min_seconds"),
                 F.max("gap").cast("bigint").alias("max_seconds")))


def car_revisits(flow: DataFrame) -> DataFrame:
    """Per car and monitor seen at least twice: passages, and the least,
    mean and greatest time between the car's consecutive passages at that
    monitor, to spot circling and parking-search traffic.
    """
    pairs = consecutive(car_passages(flow), ["car", "monitor_id"], ["action_time"])
    gap = epoch_seconds("next.action_time") - epoch_seconds("here.action_time")
    gaps = (pairs.select("car", "monitor_id", gap.alias("gap")).groupBy("car", "monitor_id")
            .agg(F.count(F.lit(1)).alias("revisits"), F.min("gap").cast("bigint").alias("min_gap_seconds"),
                 F.avg("gap").alias("avg_gap_seconds"),
                 F.max("gap").cast("bigint").alias("max_gap_seconds")))
    return gaps.select("car", "monitor_id", (F.col("revisits") + 1).alias("passages"),
                       "min_gap_seconds", "avg_gap_seconds", "max_gap_seconds")


def trips(flow: DataFrame, max_gap: int = 30) -> DataFrame:
    """Each car's trips: a passage more than ``max_gap`` minutes after the one
    before it begins a new trip.

    Passages within a slot of ``max_gap`` minutes always share a trip, so they
    shrink to one row per car and slot before any shuffle. Only these rows are
    put in order per car: their number depends on how long a plate was seen,
    not on how often. Trips run on across slots and midnight.
    """
    seconds = max(60 * int(max_gap), 1)
    point = F.struct("action_time", "monitor_id")
    slots = (flow.where(F.col("action_time").isNotNull() & has_car())
             .groupBy("car", F.floor(epoch_seconds("action_time") / seconds).alias("slot"))
             .agg(F.min(point).alias("first"), F.max(point).alias("last"), F.count(F.lit(1)).alias("passages")))
    in_order = Window.partitionBy("car").orderBy("slot")
    gap = epoch_seconds("first.action_time") - epoch_seconds(F.lag("last").over(in_order)["action_time"])
    numbered = (slots.withColumn("begins", F.coalesce(gap > 60 * int(max_gap), F.lit(True)).cast("int"))
                .withColumn("trip", F.sum("begins").over(in_order)))
    return (numbered.groupBy("car", "trip")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("passages").alias("passages"))
            .select("car", F.col("first.action_time").alias("started"), F.col("last.action_time").alias("ended"),
                    F.col("first.monitor_id").alias("origin"), F.col("last.monitor_id").alias("destination"), "passages"))


def trip_od_matrix(flow: DataFrame, max_gap: int = 30) -> DataFrame:
    """Trips from each monitor to each other one, and their mean duration."""
    duration = epoch_seconds("ended") - epoch_seconds("started")
    return (trips(flow, max_gap).groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(duration).alias("avg_seconds")))


def cloned_plates(flow: DataFrame, max_seconds: int = 30) -> DataFrame:
    """Cars seen at different monitors at most ``max_seconds`` after each other:
    how often, at how many monitors and when first."""
    seen = car_passages(flow).select("car", *BUCKET, "action_time", "monitor_id").distinct()
    pairs = consecutive(seen, ["car"], ["action_time", "monitor_id"])
    gap = epoch_seconds("next.action_time") - epoch_seconds("here.action_time")
    conflicts = pairs.where((F.col("here.monitor_id") != F.col("next.monitor_id")) & (gap <= int(max_seconds)))
    per_pair = (conflicts.groupBy("car", "here.monitor_id", F.col("next.monitor_id").alias("next_monitor"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("here.action_time").alias("first")))
    # each pair of monitors counts its conflicts once and names two monitors
    ends = per_pair.select("car", "first", F.explode(F.array(
        F.struct("monitor_id", "n"), F.struct(F.col("next_monitor").alias("monitor_id"), F.lit(0).cast("bigint").alias("n")))).alias("end"))
    return (ends.groupBy("car", "end.monitor_id").agg(F.sum("end.n").alias("n"), F.min("first").alias("first"))
            .groupBy("car").agg(F.sum("n").alias("conflicts"), F.count(F.lit(1)).alias("monitors"),
                                F.min("first").alias("first_conflict")))


# Reference SQL (DuckDB) stating each result, for the tests.
def common_cars_sql(key: str, a: str, b: str) -> str:
    return f"""WITH {FLOW_CTE_SQL}
SELECT DISTINCT car FROM flow WHERE car <> '' AND {key} = '{a}'
INTERSECT SELECT DISTINCT car FROM flow WHERE car <> '' AND {key} = '{b}'"""


COMMON_CARS_AREAS_SQL = common_cars_sql("area_id", "01", "02")

COMMON_CARS_ALL_AREA_PAIRS_SQL = f"""WITH {FLOW_CTE_SQL},
ca AS (SELECT DISTINCT car, area_id FROM flow WHERE car <> '' AND area_id IS NOT NULL)
SELECT x.area_id AS area_a, y.area_id AS area_b, CAST(count(*) AS BIGINT) AS cars
FROM ca x JOIN ca y ON x.car = y.car AND x.area_id < y.area_id
GROUP BY 1, 2"""

_ORDERED_SQL = f"""{FLOW_CTE_SQL},
p AS (SELECT car, action_time, monitor_id, camera_id,
             row_number() OVER (PARTITION BY car ORDER BY action_time, monitor_id, camera_id) AS seq
      FROM flow WHERE action_time IS NOT NULL AND car <> '')"""


def car_tracks_sql(per_day: bool) -> str:
    keys = "car, CAST(action_time AS DATE)" if per_day else "car"
    return f"""WITH {_ORDERED_SQL}
SELECT CAST(min(action_time) AS DATE) AS date, car,
       string_agg(monitor_id, '-->' ORDER BY action_time, monitor_id, camera_id) AS car_track,
       CAST(count(*) AS BIGINT) AS steps
FROM p GROUP BY {keys}"""


CAR_TRACKS_SQL = car_tracks_sql(False)
CAR_TRACKS_PER_DAY_SQL = car_tracks_sql(True)

_PAIRS_SQL = f"""{_ORDERED_SQL},
pairs AS (SELECT a.monitor_id AS from_monitor, b.monitor_id AS to_monitor,
                 a.action_time AS from_time, b.action_time AS to_time
          FROM p a JOIN p b ON a.car = b.car AND b.seq = a.seq + 1)"""

MONITOR_TRANSITIONS_SQL = f"""WITH {_PAIRS_SQL},
counts AS (SELECT from_monitor, to_monitor, count(*) AS transitions FROM pairs GROUP BY 1, 2)
SELECT from_monitor, to_monitor, CAST(transitions AS BIGINT) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_monitor) AS rate
FROM counts"""

TRANSITION_TRAVEL_TIMES_SQL = f"""WITH {_PAIRS_SQL}
SELECT from_monitor, to_monitor, CAST(count(*) AS BIGINT) AS transitions,
       avg(epoch(to_time) - epoch(from_time)) AS avg_seconds,
       CAST(min(epoch(to_time) - epoch(from_time)) AS BIGINT) AS min_seconds,
       CAST(max(epoch(to_time) - epoch(from_time)) AS BIGINT) AS max_seconds
FROM pairs GROUP BY 1, 2"""

# Cars seen at both of the two busiest monitors (busiest by passage rows,
# ties by id), the pair compared when no monitors are named.
COMMON_CARS_BUSIEST_MONITORS_SQL = f"""WITH {FLOW_CTE_SQL},
top AS (SELECT monitor_id, row_number() OVER (ORDER BY count(*) DESC, monitor_id) AS r
        FROM flow GROUP BY monitor_id),
a AS (SELECT monitor_id FROM top WHERE r = 1), b AS (SELECT monitor_id FROM top WHERE r = 2)
SELECT DISTINCT car FROM flow WHERE car <> '' AND monitor_id = (SELECT monitor_id FROM a)
INTERSECT
SELECT DISTINCT car FROM flow WHERE car <> '' AND monitor_id = (SELECT monitor_id FROM b)"""

CAR_REVISITS_SQL = f"""WITH {FLOW_CTE_SQL},
p AS (SELECT car, monitor_id, CAST(epoch(action_time) AS BIGINT) AS s
      FROM flow WHERE action_time IS NOT NULL AND car <> ''),
g AS (SELECT car, monitor_id, s - lag(s) OVER (PARTITION BY car, monitor_id ORDER BY s) AS gap FROM p)
SELECT car, monitor_id, CAST(count(*) + 1 AS BIGINT) AS passages,
       CAST(min(gap) AS BIGINT) AS min_gap_seconds, avg(gap) AS avg_gap_seconds,
       CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM g WHERE gap IS NOT NULL GROUP BY car, monitor_id"""


TRIP_OD_MATRIX_SQL = f"""WITH {_ORDERED_SQL},
g AS (SELECT *, coalesce(epoch(action_time) - epoch(lag(action_time) OVER (PARTITION BY car ORDER BY seq)) > 1800, true)
             AS begins FROM p),
t AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY car ORDER BY seq) AS trip FROM g),
trips AS (SELECT arg_min(monitor_id, seq) AS origin, arg_max(monitor_id, seq) AS destination,
                 epoch(max(action_time)) - epoch(min(action_time)) AS seconds FROM t GROUP BY car, trip)
SELECT origin, destination, CAST(count(*) AS BIGINT) AS trips, avg(seconds) AS avg_seconds FROM trips GROUP BY 1, 2"""

CLONED_PLATES_SQL = f"""WITH {FLOW_CTE_SQL},
d AS (SELECT DISTINCT car, action_time, monitor_id FROM flow WHERE action_time IS NOT NULL AND car <> ''),
n AS (SELECT *, lead(action_time) OVER w AS next_time, lead(monitor_id) OVER w AS next_monitor
      FROM d WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id)),
c AS (SELECT * FROM n WHERE monitor_id <> next_monitor AND epoch(next_time) - epoch(action_time) <= 30),
m AS (SELECT car, monitor_id FROM c UNION SELECT car, next_monitor FROM c)
SELECT car, CAST(count(*) AS BIGINT) AS conflicts,
       CAST((SELECT count(*) FROM m WHERE m.car = c.car) AS BIGINT) AS monitors, min(action_time) AS first_conflict
FROM c GROUP BY car"""
