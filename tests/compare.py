"""Row-set comparison of a Spark DataFrame with a DuckDB query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bike_sightings", "feed_documents", "feed_registry", "api_requests", "plan_documents", "plan_feeds"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, files: str = "") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}{files}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _rows(records):
    return [tuple(_norm_value(x) for x in r) for r in records]


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else x)
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, _rows(res.fetchall())


def assert_same_rows(spark_df, con, sql, ordered=False, abs_tol=1e-6):
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, abs_tol=abs_tol) for a, b in zip(g, e)), (g, e)
