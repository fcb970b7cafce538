"""Shared fixtures: one local Spark session and DuckDB views over a data folder."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("legacy_incidents", "current_incidents", "study_areas")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-test-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Rows as nested tuples of plain Python values."""
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _shape(v):
    """The row with every float blanked: rows are paired on this exactly."""
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return None if isinstance(v, float) else v


def _floats(v) -> list[float]:
    if isinstance(v, tuple):
        return [f for x in v for f in _floats(x)]
    return [v] if isinstance(v, float) else []


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def rows_of_spark(df) -> list:
    return [_plain(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [_plain(r) for r in cur.fetchall()]


def diff_rows(expected: list, got: list) -> tuple[list, list]:
    """Rows only in ``expected`` and only in ``got``; floats compared with a tolerance."""
    groups: dict = {}
    for r in expected:
        groups.setdefault(_shape(r), [[], []])[0].append(_floats(r))
    for r in got:
        groups.setdefault(_shape(r), [[], []])[1].append(_floats(r))
    missing, extra = [], []
    for shape, (exp, act) in groups.items():
        exp, act = sorted(exp), sorted(act)
        if len(exp) == len(act) and all(len(x) == len(y) and all(map(_close, x, y)) for x, y in zip(exp, act)):
            continue
        missing += [(shape, e) for e in exp if e not in act]
        extra += [(shape, a) for a in act if a not in exp]
        if len(exp) != len(act) and not missing and not extra:
            missing.append((shape, f"{len(exp)} rows expected, {len(act)} found"))
    return missing, extra
