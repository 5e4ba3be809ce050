"""The passage typing rules agree with their SQL statement on generated text,
including near misses of every format."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadflow import schemas
from roadflow.sources.flow import DATE_TEXT_SQL, SPEED_TEXT_SQL, TIMESTAMP_TEXT_SQL, type_flow

digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
near_dates = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13),
              st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y}/{m}/{d}", st.integers(2020, 2030), st.integers(1, 12), st.integers(1, 28)),
    st.text(alphabet="0123456789-/ T:.", max_size=12))
near_times = st.one_of(
    st.builds(lambda d, h, mi, s, sep: f"{d}{sep}{h:02d}:{mi:02d}:{s:02d}", near_dates,
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  "])),
    st.text(alphabet="0123456789-: T.", max_size=22))
speeds = st.one_of(digits, st.builds(lambda a, b: f"{a}{b}", st.sampled_from(["", " ", "-", "+", "  "]), digits),
                   st.sampled_from(["--", "NaN", "err", "1O5", "??", "58.5", " 7 ", "", "0"]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), near_dates), st.one_of(st.none(), near_times),
                          st.one_of(st.none(), speeds)), min_size=50, max_size=200))
def test_typing_matches_sql(spark, rows):
    raw = [(d, "0001", "1", "A", t, s, "1", "01") for d, t, s in rows]
    df = spark.createDataFrame(raw, schemas.RAW_FLOW_SCHEMA)
    got = [(r.date, r.action_time, r.speed) for r in type_flow(df).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, date VARCHAR, action_time VARCHAR, speed VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", [(i, d, t, s) for i, (d, t, s) in enumerate(rows)])
    expected = con.sql(f"""SELECT {DATE_TEXT_SQL.format(c='date')}, {TIMESTAMP_TEXT_SQL.format(c='action_time')},
                                  {SPEED_TEXT_SQL.format(c='speed')} FROM t ORDER BY i""").fetchall()
    assert got == [tuple(e) for e in expected]


fields = st.one_of(st.sampled_from(["", "0101", "01234", "2026-04-13", "2026-04-13 08:15:00", "77", " 8 ",
                                    "9x", "2026-04-13 08.15", "甲AB1234"]),
                   st.text(alphabet="0123456789 -:.", max_size=10))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.lists(fields, min_size=0, max_size=10), st.sampled_from(["", "\r", "\r\r"])),
                min_size=50, max_size=200))
def test_message_parsing_matches_sql(spark, messages):
    from roadflow.sources.lines import PARSE_FLOW_LINES_SQL, parse_flow_lines

    # made-up stream messages for the test
    rows = [(0, i, None, "\t".join(parts) + tail) for i, (parts, tail) in enumerate(messages)]
    df = spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
    got = sorted((r.kafka_offset, r.date, r.monitor_id, r.camera_id, r.car, r.action_time, r.speed,
                  r.road_id, r.area_id) for r in parse_flow_lines(df).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE road_realtime_log (kafka_partition INTEGER, kafka_offset BIGINT, "
                "arrival_time TIMESTAMPTZ, line VARCHAR)")
    con.executemany("INSERT INTO road_realtime_log VALUES (?, ?, ?, ?)", rows)
    expected = sorted(con.sql(f"""SELECT kafka_offset, date, monitor_id, camera_id, car, action_time, speed,
                                         road_id, area_id FROM ({PARSE_FLOW_LINES_SQL})""").fetchall())
    assert got == [tuple(e) for e in expected]
