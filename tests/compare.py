"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "courses",
    "assessments",
    "student_info",
    "student_registration",
    "student_vle",
    "student_assessment",
    "click_export_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} (expected {len(expected)}, got {len(got)})"
