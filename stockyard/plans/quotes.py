"""Quote models: staging, typed live quotes, backfill and daily closing snapshots."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.keys import surrogate_key
from stockyard.functions.text import blank_as_null, strict_cast
from stockyard.operators.dedup import keep_first, nulls_last_order
from stockyard.operators.slicing import latest_slice
from stockyard.schemas import QUOTE_TEXT_COLUMNS, QUOTE_TYPES, RAW_QUOTE_COLUMNS

QUOTE_KEY = ["stock_symbol", "as_of_date"]
# Text columns that break ties between copies of one (symbol, snapshot) pair.
QUOTE_TIE_COLUMNS = [c for c in QUOTE_TEXT_COLUMNS if c not in QUOTE_KEY]


def quote_date(col: str = "as_of_date") -> F.Column:
    """Date part of the snapshot text read as a timestamp; blank or unreadable text fails."""
    return strict_cast(F.col(col), T.TimestampNTZType(), col).cast("date")


def stage_quotes(raw: DataFrame, run_ts: _dt.datetime, latest_only: bool = True) -> DataFrame:
    """Raw quote rows of the latest quote date, sixteen text columns plus ``loaded_at``.

    A blank or unreadable ``as_of_date`` fails the job.  ``latest_only=False``
    keeps every quote date, for a one-pass backfill.
    """
    df = raw
    if latest_only:
        df = latest_slice(df, quote_date())
    return df.select(*QUOTE_TEXT_COLUMNS, F.lit(run_ts).cast("timestamp").alias("loaded_at"))


def dedup_quotes(df: DataFrame) -> DataFrame:
    """One row per (stock_symbol, as_of_date) text pair: the smallest by the other text columns."""
    return keep_first(df, QUOTE_KEY, nulls_last_order(QUOTE_TIE_COLUMNS))


def type_quotes(df: DataFrame, run_ts: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hash the key from the raw text, turn '' into NULL and cast strictly.

    Columns named in ``keep`` pass through unchanged, before ``loaded_at``.
    """
    cols = [surrogate_key("stock_symbol", "as_of_date").alias("stock_date_key")]
    for c in QUOTE_TEXT_COLUMNS:
        if c in QUOTE_TYPES:
            cols.append(strict_cast(blank_as_null(c), QUOTE_TYPES[c], c).alias(c))
        else:
            cols.append(F.col(c))
    cols.extend(F.col(c) for c in keep)
    cols.append(F.lit(run_ts).cast("timestamp").alias("loaded_at"))
    return df.select(*cols)


def clean_quotes(staged: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed live quotes, one row per symbol and snapshot time, with ``stock_date_key``."""
    return type_quotes(dedup_quotes(staged), run_ts)


def clean_quotes_backfill(raw: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Typed quotes over every quote date at once (the quote history)."""
    return clean_quotes(stage_quotes(raw, run_ts, latest_only=False), run_ts)


SNAPSHOT_COLUMNS = [
    "stock_symbol",
    "trade_date",
    "company_name",
    "as_of_date",
    "opening_price",
    "max_price",
    "min_price",
    "closing_price",
    "previous_closing",
    "difference_rs",
    "percent_change",
    "volume",
    "amount",
]


def last_of_day(history: DataFrame) -> DataFrame:
    """Each symbol's last quote per trade date (an intraday snapshot loses to the close)."""
    return keep_first(
        history,
        ["stock_symbol", "trade_date"],
        [F.col("as_of_date").desc_nulls_last(), F.col("stock_date_key").asc_nulls_last()],
    )


def daily_closing_snapshots(history: DataFrame) -> DataFrame:
    """The columns the indicators need of each symbol's last quote per trade date."""
    return last_of_day(history).select(*SNAPSHOT_COLUMNS)


def indicator_base(history: DataFrame) -> DataFrame:
    """Daily closing snapshots with a symbol and a date: the input of every indicator."""
    return daily_closing_snapshots(history).where(
        F.col("stock_symbol").isNotNull() & F.col("trade_date").isNotNull()
    )


def quote_revisions(raw: DataFrame) -> DataFrame:
    """One row per value of a snapshot that a later poll changed.

    Each poll gives one version of a snapshot; where its rows differ, the
    smallest by the other text columns.  A window over the versions of one
    snapshot holds one row per poll, however often a poll was loaded.
    """
    values = [c for c in RAW_QUOTE_COLUMNS if c not in QUOTE_KEY]
    known = raw.where((F.col("stock_symbol") != "") & (F.col("as_of_date") != ""))
    versions = keep_first(known, [*QUOTE_KEY, "fetched_at"], nulls_last_order(values))
    polls = Window.partitionBy(*QUOTE_KEY).orderBy("fetched_at")
    steps = versions.withColumn("__before", F.lag(F.struct(*values)).over(polls)).where(F.col("__before").isNotNull())
    changes = [
        F.when(
            ~F.col(c).eqNullSafe(F.col(f"__before.{c}")),
            F.struct(F.lit(c).alias("column_name"), F.col(f"__before.{c}").alias("old_value"), F.col(c).alias("new_value")),
        )
        for c in values
    ]
    found = steps.select(
        *QUOTE_KEY,
        F.col("fetched_at").cast("timestamp_ntz").alias("revised_at"),
        F.explode(F.array_compact(F.array(*changes))).alias("__change"),
    )
    return found.select(*QUOTE_KEY, "revised_at", "__change.*")
