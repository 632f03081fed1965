"""Comparison of a Spark result with the same query stated as DuckDB SQL over the raw tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``sf_dir`` as a view of its name."""
    con = duckdb.connect()
    try:
        for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _as_float(v):
    return None if v is None else float(v)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, repr(v)) for v in row)


def normalise(names: list[str], left: list[tuple], right: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Bring both row lists to comparable values; a column holding a float anywhere is compared as floats."""
    float_cols = {
        i
        for i in range(len(names))
        if any(isinstance(r[i], float) for r in left) or any(isinstance(r[i], float) for r in right)
    }

    def fix(rows):
        out = []
        for r in rows:
            out.append(tuple(_norm(_as_float(v) if i in float_cols else v) for i, v in enumerate(r)))
        return out

    return fix(left), fix(right)


def assert_matches_sql(df: DataFrame, sf_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` holds exactly the rows (and column names) of ``sql``; returns the row count."""
    names, expected = duck_rows(sf_dir, sql)
    assert df.columns == names, f"columns differ: {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    got_n, exp_n = normalise(names, got, expected)
    if not ordered:
        got_n = sorted(got_n, key=_sort_key)
        exp_n = sorted(exp_n, key=_sort_key)
    if got_n != exp_n:
        missing = [r for r in exp_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in exp_n][:5]
        raise AssertionError(
            f"{len(got_n)} rows from Spark, {len(exp_n)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got_n)
