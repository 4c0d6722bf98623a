"""Shared fixtures: a local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

from tidemark.session import build_session

TABLES = ("app_log", "db_changes", "route_rules", "dim_user_info", "dim_sku_info",
          "dim_spu_info", "dim_base_trademark", "dim_base_category3", "dim_base_province")


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value == value else "nan")
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def assert_same_rows(got, want, limit: int = 5):
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:limit]
    extra = list((g - w).elements())[:limit]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
