"""Stored rolling indicators that follow the corrections of a quote history stored by day.

Each version of the indicators carries the number of the history's version it reflects. A refresh compares
the days rewritten since, finds the closings that differ, and recalculates the rows whose 30 days hold one of
them. A refresh that stopped leaves the earlier version readable and is done by the next.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.dedup import keep_first
from stockyard.plans.indicators import in_month_of, price_and_volume_indicators
from stockyard.plans.quotes import last_of_day
from stockyard.session import settled
from stockyard.sinks.day_merges import DAY_FOLDER, day_folders, read_days, write_days

ROW = ["stock_symbol", "trade_date"]
#: What the indicators rest on.
CLOSING_COLUMNS = [*ROW, "stock_date_key", "as_of_date", "closing_price", "percent_change", "volume", "fetched_at"]
#: Days that a closing affects, its own included.
REACH = 30


def _closings(quotes: DataFrame) -> DataFrame:
    known = quotes.select(CLOSING_COLUMNS).where(F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull())
    return last_of_day(known)


def all_indicators(quotes: DataFrame) -> DataFrame:
    """The indicators of a whole quote history, calculated at once."""
    return price_and_volume_indicators(_closings(quotes))


def _around(days: Iterable[_dt.date], first: int, last: int) -> set[_dt.date]:
    """All days from ``first`` to ``last`` days after any of ``days``."""
    numbers = {d.toordinal() + i for d in days for i in range(first, last + 1)}
    return {_dt.date.fromordinal(n) for n in numbers if 1 <= n <= _dt.date.max.toordinal()}


def _changed(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """(stock_symbol, trade_date) of the quotes that only one of two states holds; each state has a quote once."""
    both = now.select(CLOSING_COLUMNS)
    if before is not None:
        both = both.unionAll(before.select(CLOSING_COLUMNS)).groupBy(CLOSING_COLUMNS).count().where("count = 1")
    return both.select(ROW).where(F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull()).distinct()


def refresh_indicators(spark: SparkSession, history: str, target: str) -> None:
    """Bring the indicators at ``target`` up to the quote history at ``history``.

    Rows that no changed closing reaches stay as stored. Trade dates are listed in the driver, one entry per
    calendar day.
    """
    (folders, version), (_, done) = day_folders(spark, history), day_folders(spark, target)
    if version == done:
        return
    earlier, _ = day_folders(spark, history, done)
    rewritten = [day for day, folder in folders.items() if folder != earlier.get(day)]
    old = [earlier[day] for day in rewritten if day in earlier]
    changed = settled(_changed(spark.read.parquet(*old) if old else None, read_days(spark, history, rewritten)))
    affected = _around((r[0] for r in changed.select("trade_date").distinct().collect()), 0, REACH - 1)
    # A filter on the dates themselves lets the scan skip the files of other days.
    needed = read_days(spark, history).where(F.col("trade_date").isin(sorted(_around(affected, 1 - REACH, 0))))
    # Changed rows stand beside the closings, without values, so that one window both calculates and tells whom they reach.
    rows = _closings(needed).withColumn("removed", F.lit(False)).unionByName(changed.withColumn("removed", F.lit(True)), allowMissingColumns=True)
    fresh = price_and_volume_indicators(rows, F.col("removed"), in_month_of("removed").alias("reached")).where("reached").drop("reached")
    ranked = fresh.withColumn("rank", F.col("removed").cast("int"))
    stored = read_days(spark, target, [d.isoformat() for d in affected])
    if stored is not None:
        ranked = ranked.unionByName(stored.withColumn("rank", F.lit(2)))
    # A changed row without a closing stays as a removed one and takes the place of what was stored.
    merged = keep_first(ranked, ROW, [F.col("rank")]).drop("rank")
    write_days(merged.withColumn(DAY_FOLDER, F.col("trade_date").cast("string")), target, version)


def read_indicators(spark: SparkSession, target: str) -> DataFrame | None:
    """All stored indicators; None if there are none."""
    stored = read_days(spark, target)
    return None if stored is None else stored.where("not removed").drop("removed")
