"""Compare a Spark DataFrame with a DuckDB statement result, row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "interaction_log",
    "content_changelog",
    "feature_records",
    "metric_records",
    "lookup_requests",
    "feature_registry",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
    rows = []
    for rec in out.itertuples(index=False, name=None):
        norm = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                norm.append(None)
            elif isinstance(v, dict):
                norm.append(tuple(sorted(v.items())))
            elif isinstance(v, list) and v and isinstance(v[0], tuple):
                norm.append(tuple(sorted(v)))
            elif isinstance(v, float):
                norm.append(round(v, 9))
            elif hasattr(v, "item"):
                norm.append(v.item())
            else:
                norm.append(v)
        rows.append(tuple(norm))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    left = spark_df.toPandas()
    right = con.sql(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = _normalise(left), _normalise(right)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the DuckDB statement"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
