"""Replays of scheduled daily loads, and keyed merges, computed as single Spark jobs.

A daily schedule runs staging, cleaning and the strictly-newer append once per
fetch day.  Running that loop literally costs one pass over a growing log per
day.  Its outcome can be derived in one pass instead, because what a run
appends depends on the log only through a few numbers per fetch day:

* ``D(F)``: the latest quote date of the log on day ``F`` (a running maximum),
* ``A(F)``: the latest snapshot time among that date's rows fetched by ``F``,
* ``M(F)``: the stored maximum before day ``F``'s run, the running maximum of
  ``A`` over earlier days.

These form a table with one row per fetch day (bounded by the calendar).  A
snapshot key enters on the first day ``F`` on or after one of its fetches with
``D(F)`` equal to its quote date and a snapshot time later than ``M(F)``; its
row is the smallest copy fetched by then, exactly what that day's dedup keeps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.keys import surrogate_key
from stockyard.operators.dedup import keep_first, nulls_last_order
from stockyard.plans.quotes import QUOTE_TIE_COLUMNS, quote_date, type_quotes
from stockyard.schemas import QUOTE_TEXT_COLUMNS
from stockyard.streaming.quote_history import snapshot_time


def _runs(rows: DataFrame) -> DataFrame:
    """One row per fetch day: the day ``F``, its latest quote date ``D`` and the prior mark ``M``."""
    per_day = rows.groupBy("__fday").agg(F.max("__qdate").alias("__day_max"))
    by_day = Window.orderBy("__fday")
    runs = per_day.select(
        F.col("__fday").alias("__run"),
        F.max("__day_max").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("__latest"),
    )
    # Latest snapshot per (fetch day, quote date): bounded by days x quote dates.
    per_pair = rows.groupBy("__fday", "__qdate").agg(F.max("__ts").alias("__pair_max"))
    reach = runs.join(
        per_pair, (per_pair["__qdate"] == runs["__latest"]) & (per_pair["__fday"] <= runs["__run"])
    )
    appended_max = reach.groupBy("__run", "__latest").agg(F.max("__pair_max").alias("__run_max"))
    return appended_max.withColumn(
        "__mark", F.max("__run_max").over(Window.orderBy("__run").rowsBetween(Window.unboundedPreceding, -1))
    )


def daily_build_replay(raw: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Stock history after one daily build per fetch day, in fetch-day order, on an empty target."""
    return rows_by_run(raw, run_ts).drop("run_day")


def rows_by_run(raw: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """That history with ``run_day``, the fetch day whose build appended the row."""
    rows = raw.select(
        *QUOTE_TEXT_COLUMNS,
        F.to_date("fetched_at").alias("__fday"),
        quote_date().alias("__qdate"),
        snapshot_time().alias("__ts"),
        surrogate_key("stock_symbol", "as_of_date").alias("__key"),
    )
    # One row per fetch day, so its size is bounded by the calendar; broadcasting
    # it keeps the log from being shuffled on the quote date, which every row of
    # a day shares.
    runs = F.broadcast(_runs(rows))
    cand = rows.join(
        runs,
        (rows["__qdate"] == runs["__latest"])
        & (runs["__run"] >= rows["__fday"])
        & (runs["__mark"].isNull() | (rows["__ts"] > runs["__mark"])),
    )
    first = cand.groupBy("__key").agg(F.min("__run").alias("__entered"))
    fetched_by_then = rows.join(first, "__key").where(F.col("__fday") <= F.col("__entered"))
    kept = keep_first(fetched_by_then, ["__key"], nulls_last_order(QUOTE_TIE_COLUMNS))
    return type_quotes(kept.withColumnRenamed("__entered", "run_day"), run_ts, keep=("run_day",))


def latest_fetch_per_key(raw: DataFrame) -> DataFrame:
    """One raw row per (symbol, snapshot) text pair: from its latest fetch, then the smallest text."""
    return keep_first(
        raw,
        ["stock_symbol", "as_of_date"],
        [F.col("fetched_at").desc_nulls_last(), *nulls_last_order(QUOTE_TIE_COLUMNS)],
    )


def typed_with_fetch(raw_rows: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed quote rows that keep their ``fetched_at`` before ``loaded_at``."""
    rows = raw_rows.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    return type_quotes(rows, run_ts, keep=("fetched_at",))
