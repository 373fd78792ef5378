"""Comparing a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            path = os.path.join(folder, entry)
            pattern = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {entry[: -len('.parquet')]} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", round(float(value), 4))
    if isinstance(value, float):
        return ("n", None if math.isnan(value) else round(value, 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("v", value)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in s_rows] == [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        assert normalized(s_rows) == normalized(d_rows)
