"""Compare a Spark result with DuckDB running reference SQL over the same
Parquet tables (each registered as a view under its table name)."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.9g}")
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if got != want:
        diffs = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diffs}")
