"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection that exposes the same tables as views under their own names."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from roadflow.session import build_session

TABLES = ["monitor_flow_action", "monitor_camera_info", "road_realtime_log", "traffic_task"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="roadflow-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "roadflow-tests", 8,
                            {"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches(df, con, sql: str):
    """The Spark result equals the SQL result as a multiset of rows.

    The Spark rows are written to Parquet and compared inside DuckDB with
    EXCEPT ALL in both directions; doubles are compared to 9 decimals.
    """
    folder = tempfile.mkdtemp(prefix="roadflow-compare-")
    df.write.mode("overwrite").parquet(folder)
    spark_rel = f"read_parquet('{folder}/*.parquet')"
    columns = df.columns
    expected_cols = con.sql(sql).columns
    assert [c.lower() for c in expected_cols] == [c.lower() for c in columns], (expected_cols, columns)
    types = dict(zip(con.sql(sql).columns, con.sql(sql).types))

    def norm(rel: str) -> str:
        cols = []
        for c in columns:
            if str(types[c]).upper() in ("DOUBLE", "FLOAT") or str(types[c]).startswith("DECIMAL"):
                cols.append(f'round(CAST("{c}" AS DOUBLE), 9) AS "{c}"')
            elif str(types[c]).upper().startswith("TIMESTAMP WITH"):
                cols.append(f'CAST("{c}" AS TIMESTAMPTZ) AS "{c}"')
            else:
                cols.append(f'CAST("{c}" AS {types[c]}) AS "{c}"')
        return f"SELECT {', '.join(cols)} FROM ({rel})"

    left = norm(f"SELECT * FROM {spark_rel}") if os.listdir(folder) else None
    right = norm(sql)
    n_expected = con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    if left is None or not any(f.endswith(".parquet") for f in os.listdir(folder)):
        assert n_expected == 0 and df.count() == 0
        return
    n_actual = con.sql(f"SELECT count(*) FROM {spark_rel}").fetchall()[0][0]
    assert n_actual == n_expected, (n_actual, n_expected)
    missing = con.sql(f"SELECT * FROM (({right}) EXCEPT ALL ({left})) LIMIT 5").fetchall()
    extra = con.sql(f"SELECT * FROM (({left}) EXCEPT ALL ({right})) LIMIT 5").fetchall()
    assert not missing and not extra, {"missing": missing, "unexpected": extra}
