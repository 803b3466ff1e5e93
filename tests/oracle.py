"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return ("",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("",)
        return ("f", float(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.isoformat())
    if isinstance(v, datetime.date):
        return ("t", pd.Timestamp(v).isoformat())
    if hasattr(v, "tolist"):
        return ("a", tuple(v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _sort_key(row: tuple) -> tuple:
    return tuple((c[0], round(c[1], 3)) if c[0] == "f" else c for c in row)


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted((tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_sort_key)


def same_row(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, data_dir: str, sql: str, check_order_of_columns: bool = True) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    if check_order_of_columns:
        assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    else:
        got = got[sorted(got.columns)]
        want = want[sorted(want.columns)]
        assert list(got.columns) == list(want.columns)
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert same_row(a, b), (a, b)
