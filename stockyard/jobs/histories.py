"""Jobs on stored quote histories: compaction, versions as of any time, and alerts from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.context import Run
from stockyard.jobs.streams import merge_polls
from stockyard.plans.replay import latest_fetch_per_key, rows_by_run, typed_with_fetch
from stockyard.sinks.compaction import compact_loads
from stockyard.sinks.day_merges import read_days
from stockyard.sinks.indicator_store import all_indicators, read_indicators, refresh_indicators
from stockyard.sinks.quote_versions import merge_versions, polled_quotes, read_versions, with_validity
from stockyard.sinks.tables import LOAD_COL, append_loads, read_loads
from stockyard.streaming.price_alerts import read_alerts, start_alert_stream


def quote_history_compaction(spark: SparkSession, landing: str) -> DataFrame:
    """The stock history that daily builds stored load by load, after its loads were merged into few files."""
    run = Run(spark, landing)
    target = run.path("stock_history")
    rows = rows_by_run(run.table("quote_feed"), run.ts)
    load = F.concat(F.lit("L0"), F.date_format("run_day", "yyyyMMdd"))
    append_loads(rows.withColumn(LOAD_COL, load).drop("run_day"), target)
    compact_loads(spark, target, [F.col("as_of_date"), F.col("stock_date_key")])
    stored = read_loads(spark, target)
    return rows.drop("run_day") if stored is None else stored


def quote_history_as_of(spark: SparkSession, landing: str) -> DataFrame:
    """Every version of each quote with the time it held: earlier polls are merged first, then the latest."""
    run = Run(spark, landing)
    polls, target = run.table("quote_feed"), run.path("quote_versions")
    latest = polls.select(F.max("fetched_at")).scalar()
    merge_versions(polls.where(F.col("fetched_at") < latest), target)
    merge_versions(polls.where(F.col("fetched_at") == latest), target)
    stored = read_versions(spark, target)
    return with_validity(polled_quotes(polls)) if stored is None else stored


def price_alerts_stream(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Alerts on far price moves and on stocks that stopped trading, from the quote log read as a stream."""
    run = Run(spark, landing, warehouse)
    target = run.path("price_alerts")
    start_alert_stream(spark, f"{landing.rstrip('/')}/quote_feed.parquet", run.path("alert_history"), target, run.path("alert_checkpoint")).awaitTermination()
    return read_alerts(spark, target)


def refresh_indicators_after_corrections(spark: SparkSession, landing: str, warehouse: str | None = None, singly: int = 2) -> DataFrame:
    """Stored rolling price and volume indicators, kept true to quotes that later polls correct.

    Polls newer than those merged are taken in the order they were fetched: the last ``singly`` of them one by
    one, those before together, which gives the same rows.
    """
    run = Run(spark, landing, warehouse)
    history, target = run.path("corrected_quotes"), run.path("price_and_volume_indicators")
    # An update that stopped between its two steps is finished first.
    refresh_indicators(spark, history, target)
    fetched = F.col("fetched_at").cast("timestamp_ntz")
    polls, stored = run.table("quote_feed"), read_days(spark, history)
    if stored is not None:
        polls = polls.where(fetched > stored.select(F.max("day_merged_to")).scalar())
    times = polls.select(fetched.alias("at")).distinct().orderBy(F.desc("at")).limit(singly).collect()
    single = [F.lit(r["at"].isoformat()).cast("timestamp_ntz") for r in reversed(times)]
    for part in [polls.where(fetched < single[0]), *(polls.where(fetched == at) for at in single)] if single else []:
        merge_polls(run, part, history)
        refresh_indicators(spark, history, target)
    found = read_indicators(spark, target)
    return all_indicators(typed_with_fetch(latest_fetch_per_key(polls), run.ts)) if found is None else found
