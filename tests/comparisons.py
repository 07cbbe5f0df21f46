"""The test data folder and comparisons of Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import duckdb

TABLES = ("events", "boards", "cell_rules", "marks", "targets", "windows")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per table of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def as_rows(df) -> list[tuple]:
    """Rows of a pandas frame as sorted tuples of strings, floats rounded, dates as timestamps."""
    frame = df.copy()
    for col in frame.columns:
        if frame[col].dtype.kind == "f":
            frame[col] = frame[col].round(9)
        elif len(frame) and type(frame[col].iloc[0]) is dt.date:
            frame[col] = frame[col].astype("datetime64[us]")
    return sorted(tuple(str(v) for v in row) for row in frame.itertuples(index=False))


# Physical operators that would mean a quadratic join or rows leaving the JVM.
BANNED_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def assert_jvm_only_plan(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in BANNED_PLAN_NODES if node in plan]
    assert not found, f"plan contains {found}"


def assert_matches_sql(df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a set of rows, with the same columns."""
    assert_jvm_only_plan(df)
    got = df.toPandas()
    expected = con.execute(sql).df()
    assert list(expected.columns) == list(got.columns)
    assert as_rows(got) == as_rows(expected)
