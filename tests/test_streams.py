"""Stream jobs: restart from the checkpoint after any batch gives the rows of one uninterrupted run."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from stockyard.streaming.latest_quotes import read_board, start_board_stream
from stockyard.streaming.quote_history import read_quote_history, start_quote_history_stream


def _polls(spark, sf_dir):
    feed = spark.read.parquet(os.path.join(sf_dir, "quote_feed.parquet"))
    times = sorted(r[0] for r in feed.select("fetched_at").distinct().collect())
    return feed, times


def _land(feed, folder, lo, hi):
    """Append the polls with ``lo <= fetched_at < hi`` to the landed log folder as new files."""
    part = feed.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))
    part.coalesce(1).write.mode("append").parquet(folder)


def _expected_history_keys(sf_dir):
    raw = pd.read_parquet(os.path.join(sf_dir, "quote_feed.parquet"))
    raw["ts"] = pd.to_datetime(raw["as_of_date"].replace("", None), format="ISO8601")
    raw = raw.sort_values("fetched_at")
    polls = raw.groupby("fetched_at")["ts"].max().sort_index()
    before = polls.cummax().shift(1)
    raw = raw.join(before.rename("before"), on="fetched_at")
    taken = raw[raw["before"].isna() | (raw["ts"] > raw["before"])]
    keys = taken[["stock_symbol", "ts"]].drop_duplicates()
    return sorted((s, None if pd.isna(t) else t.to_pydatetime()) for s, t in keys.itertuples(index=False))


def _history_keys(df):
    return sorted(((r.stock_symbol, r.as_of_date) for r in df.select("stock_symbol", "as_of_date").collect()), key=repr)


def test_quote_history_restart_matches_single_run(spark, sf_small, tmp_path):
    feed, times = _polls(spark, sf_small)
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    end = times[-1] + pd.Timedelta(seconds=1).to_pytimedelta()
    log, target, ckpt = str(tmp_path / "log"), str(tmp_path / "hist"), str(tmp_path / "ckpt")

    _land(feed, log, times[0], cut1)
    start_quote_history_stream(spark, log, target, ckpt).awaitTermination()
    _land(feed, log, cut1, cut2)
    start_quote_history_stream(spark, log, target, ckpt).awaitTermination()
    start_quote_history_stream(spark, log, target, ckpt).awaitTermination()
    _land(feed, log, cut2, end)
    start_quote_history_stream(spark, log, target, ckpt).awaitTermination()
    restarted = read_quote_history(spark, target)

    whole_target, whole_ckpt = str(tmp_path / "hist1"), str(tmp_path / "ckpt1")
    start_quote_history_stream(spark, log, whole_target, whole_ckpt).awaitTermination()
    single = read_quote_history(spark, whole_target)

    assert restarted.count() == restarted.select("stock_date_key").distinct().count()
    assert _history_keys(restarted) == _history_keys(single)
    assert _history_keys(restarted) == sorted(_expected_history_keys(sf_small), key=repr)


def test_latest_board_holds_newest_snapshot_per_symbol(spark, sf_small, tmp_path):
    feed, times = _polls(spark, sf_small)
    cut = times[len(times) // 2]
    end = times[-1] + pd.Timedelta(seconds=1).to_pytimedelta()
    log, board, ckpt = str(tmp_path / "log"), str(tmp_path / "board"), str(tmp_path / "ckpt")
    _land(feed, log, times[0], cut)
    start_board_stream(spark, log, board, ckpt).awaitTermination()
    _land(feed, log, cut, end)
    start_board_stream(spark, log, board, ckpt).awaitTermination()
    got = {r.stock_symbol: r.as_of_date for r in read_board(spark, board).collect()}

    raw = pd.read_parquet(os.path.join(sf_small, "quote_feed.parquet"))
    raw = raw[raw["stock_symbol"].notna() & raw["as_of_date"].notna() & (raw["as_of_date"] != "")]
    newest = pd.to_datetime(raw["as_of_date"], format="ISO8601").groupby(raw["stock_symbol"]).max()
    assert got == {s: t.to_pydatetime() for s, t in newest.items()}


def test_sentiment_stream_restart_matches_batch_history(spark, sf_small, tmp_path):
    from stockyard.jobs import models
    from stockyard.streaming.open_group import read_history
    from stockyard.streaming.sentiment_history import start_sentiment_stream

    raw = spark.read.parquet(os.path.join(sf_small, "broker_holdings.parquet"))
    day = F.to_date(F.col("scraped_at").try_cast("timestamp_ntz"))
    days = sorted(r[0] for r in raw.select(day.alias("d")).where("d is not null").distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], None]
    log, target, ckpt = str(tmp_path / "log"), str(tmp_path / "hist"), str(tmp_path / "ckpt")
    for lo, hi in zip(cuts, cuts[1:]):
        part = raw.where(day >= F.lit(lo)) if hi is None else raw.where((day >= F.lit(lo)) & (day < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(log)
        start_sentiment_stream(spark, log, target, ckpt).awaitTermination()
    start_sentiment_stream(spark, log, target, ckpt).awaitTermination()

    cols = [c for c in read_history(spark, target).columns if c != "loaded_at"]
    streamed = sorted((tuple(r) for r in read_history(spark, target).select(*cols).collect()), key=repr)
    batch = sorted(
        (tuple(r) for r in models.broker_sentiment_history(spark, sf_small).select(*cols).collect()), key=repr
    )
    assert streamed == batch
