"""Jobs for continuously maintained tables: streams over the landed logs, replays and merges.

The stream jobs read the landed log with Structured Streaming, process what is
available (``availableNow``) and return the maintained table.  Run again with the
same ``warehouse`` folder, they pick up only files landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.context import Run
from stockyard.plans.replay import daily_build_replay as replay_plan
from stockyard.plans.replay import latest_fetch_per_key, typed_with_fetch
from stockyard.sinks.day_merges import merge_by_day, read_days
from stockyard.sinks.tables import merge_by_key
from stockyard.streaming.open_group import read_history
from stockyard.streaming.latest_quotes import read_board, start_board_stream
from stockyard.streaming.quote_history import read_quote_history, snapshot_time, start_quote_history_stream
from stockyard.streaming.sentiment_history import start_sentiment_stream


def _log_path(landing: str, name: str) -> str:
    return f"{landing.rstrip('/')}/{name}.parquet"


def stream_quote_history(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Stock history maintained from the raw quote log read as a stream."""
    run = Run(spark, landing, warehouse)
    target = run.path("stock_history_stream")
    q = start_quote_history_stream(spark, _log_path(landing, "quote_feed"), target, run.path("quote_stream_checkpoint"))
    q.awaitTermination()
    return read_quote_history(spark, target)


def stream_broker_sentiment_history(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Broker sentiment history maintained from raw holdings read as a stream."""
    run = Run(spark, landing, warehouse)
    target = run.path("sentiment_history_stream")
    q = start_sentiment_stream(
        spark, _log_path(landing, "broker_holdings"), target, run.path("sentiment_stream_checkpoint")
    )
    q.awaitTermination()
    return read_history(spark, target)


def stream_latest_quotes(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Board of each symbol's most recent snapshot, maintained from the quote log as a stream."""
    run = Run(spark, landing, warehouse)
    board = run.path("latest_quote_board")
    q = start_board_stream(spark, _log_path(landing, "quote_feed"), board, run.path("board_stream_checkpoint"))
    q.awaitTermination()
    return read_board(spark, board)


def daily_build_replay(spark: SparkSession, landing: str) -> DataFrame:
    """Stock history as one scheduled daily build per fetch day would have accumulated it."""
    run = Run(spark, landing)
    return replay_plan(run.table("quote_feed"), run.ts)


def merge_stock_history(spark: SparkSession, landing: str) -> DataFrame:
    """Stock history upserted by key from every poll; replaying the latest poll changes nothing."""
    run = Run(spark, landing)
    raw = run.table("quote_feed")
    target = run.path("stock_history_merged")
    key = ["stock_date_key"]
    order = [F.col("fetched_at").desc_nulls_last()]
    merge_by_key(typed_with_fetch(latest_fetch_per_key(raw), run.ts), target, key, order)
    last_poll = raw.where(F.col("fetched_at") == raw.select(F.max("fetched_at")).scalar())
    return merge_by_key(typed_with_fetch(latest_fetch_per_key(last_poll), run.ts), target, key, order)


def merge_polls(run: Run, polls: DataFrame, target: str) -> None:
    """Merge the quote rows of some polls into the history stored by snapshot day at ``target``."""
    day = snapshot_time().cast("date").alias("snapshot_day")
    marks = polls.groupBy(day).agg(F.max(F.col("fetched_at").cast("timestamp_ntz")).alias("day_merged_to"))
    rows = typed_with_fetch(latest_fetch_per_key(polls), run.ts).withColumn("snapshot_day", F.to_date("as_of_date"))
    merge_by_day(rows, marks, target, "stock_date_key", "snapshot_day", "fetched_at")


def merge_stock_history_partitioned(spark: SparkSession, landing: str) -> DataFrame:
    """Stock history upserted by key and stored by snapshot day: first all earlier polls, then the latest, which rewrites only its days."""
    run = Run(spark, landing)
    raw = run.table("quote_feed")
    target = run.path("stock_history_by_day")
    latest = raw.select(F.max("fetched_at")).scalar()
    merge_polls(run, raw.where(F.col("fetched_at") < latest), target)
    merge_polls(run, raw.where(F.col("fetched_at") == latest), target)
    stored = read_days(spark, target)
    if stored is None:
        rows = typed_with_fetch(raw, run.ts)
        return rows.withColumns({"snapshot_day": F.to_date("as_of_date"), "day_merged_to": F.col("fetched_at")})
    return stored
