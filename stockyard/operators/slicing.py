"""Date slices of a table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_slice(df: DataFrame, date_expr: Column | str) -> DataFrame:
    """Rows whose ``date_expr`` equals its maximum over the whole table.

    The maximum is a scalar subquery: Spark computes it once (a one-column
    partial/final aggregate) and filters the scan with its value.
    """
    e = _col(date_expr)
    latest = df.select(F.max(e)).scalar()
    return df.where(e == latest)


def trailing_days(
    df: DataFrame, date_col: Column | str, days: int, today: _dt.date | str | Column | None = None
) -> DataFrame:
    """Rows with ``date_col >= today - days`` (calendar days) and a non-null date."""
    if today is None:
        t = F.current_date()
    elif isinstance(today, Column):
        t = today
    else:
        t = F.lit(today).cast("date")
    c = _col(date_col)
    return df.where(c.isNotNull() & (c >= F.date_sub(t, days)))
