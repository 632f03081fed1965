"""Histories do not depend on how the landed rows are spread over batches or on the session's time zone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans.quotes import clean_quotes, stage_quotes
from stockyard.schemas import RAW_HOLDING, RAW_QUOTE
from stockyard.sinks.exports import write_dated_csv
from stockyard.sinks.tables import append_newer, load_id, next_load
from stockyard.streaming.open_group import read_history
from stockyard.streaming.quote_history import start_quote_history_stream
from stockyard.streaming.sentiment_history import start_sentiment_stream

RUN = dt.datetime(2026, 1, 5, 18, 0)


def _quotes(spark, rows):
    """Quote rows made up for the tests from (symbol, snapshot, closing price, fetch time)."""
    full = []
    for symbol, snapshot, close, fetched in rows:
        given = {"stock_symbol": symbol, "as_of_date": snapshot, "closing_price": close, "trade_date": (snapshot or "")[:10], "fetched_at": fetched}
        full.append(tuple(given.get(f.name, "") for f in RAW_QUOTE))
    return spark.createDataFrame(full, RAW_QUOTE)


@pytest.fixture
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"], indirect=True)
@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_poll_split_over_files_is_applied_as_a_whole(spark, tmp_path, zone, files_per_batch):
    first, second = dt.datetime(2026, 1, 4, 16), dt.datetime(2026, 1, 5, 16)
    landed = [
        [("AAAAA", "2026-01-04T15:00:00", "12", first), ("BBBBB", "2026-01-04T11:00:00", "7", first)],
        [("AAAAA", "2026-01-04T15:00:00", "10", first), ("CCCCC", "2026-01-04T12:00:00", "3", first)],
        [("AAAAA", "2026-01-04T15:00:00", "99", second), ("BBBBB", "2026-01-05T15:00:00", "8", second)],
    ]
    log = str(tmp_path / "log")
    for n, rows in enumerate(landed):
        _quotes(spark, rows).coalesce(1).write.mode("append").parquet(log)
        for name in os.listdir(log):  # later files are read later
            if name.endswith(".parquet") and not name.startswith("landed"):
                os.rename(f"{log}/{name}", f"{log}/landed{n}.parquet")
                os.utime(f"{log}/landed{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    target = str(tmp_path / "history")
    start_quote_history_stream(spark, log, target, str(tmp_path / "progress"), files_per_batch).awaitTermination()
    got = sorted((r.stock_symbol, str(r.as_of_date), int(r.closing_price)) for r in read_history(spark, target).collect())
    assert got == [
        ("AAAAA", "2026-01-04 15:00:00", 10),
        ("BBBBB", "2026-01-04 11:00:00", 7),
        ("BBBBB", "2026-01-05 15:00:00", 8),
        ("CCCCC", "2026-01-04 12:00:00", 3),
    ]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_scrape_date_split_over_files_is_applied_as_a_whole(spark, tmp_path, files_per_batch):
    log = str(tmp_path / "log")
    for n, (symbol, broker, quantity, day) in enumerate(
        [("AAAAA", "1", 100, 4), ("AAAAA", "2", 300, 4), ("BBBBB", "1", 50, 4), ("AAAAA", "1", 70, 5)]
    ):
        given = {"broker": broker, "quantity": quantity, "type": "buy", "symbol": symbol, "period_range": "week", "scraped_at": f"2026-01-0{day} 13:30:00.000000"}
        row = spark.range(1).select(*(F.lit(given[f.name]).cast(f.dataType).alias(f.name) for f in RAW_HOLDING))
        row.coalesce(1).write.mode("append").parquet(log)
        for name in os.listdir(log):
            if name.endswith(".parquet") and not name.startswith("landed"):
                os.rename(f"{log}/{name}", f"{log}/landed{n}.parquet")
                os.utime(f"{log}/landed{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    target = str(tmp_path / "history")
    start_sentiment_stream(spark, log, target, str(tmp_path / "progress"), files_per_batch).awaitTermination()
    got = sorted((str(r.scraped_date), r.symbol, r.total_buy_qty) for r in read_history(spark, target).collect())
    assert got == [("2026-01-04", "AAAAA", 400), ("2026-01-04", "BBBBB", 50), ("2026-01-05", "AAAAA", 70)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"], indirect=True)
def test_append_takes_strictly_newer_rows_in_any_time_zone(spark, tmp_path, zone):
    target = str(tmp_path / "history")

    def rows(*times):
        return spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz"))

    append_newer(rows("2026-01-04 15:00:00"), target, "t", load_id(1))
    append_newer(rows("2026-01-04 15:00:00"), target, "t", next_load(spark, target))
    out = append_newer(rows("2026-01-04 15:00:00", "2026-01-04 15:01:00", "2026-01-04 14:59:00"), target, "t", next_load(spark, target))
    assert sorted(str(r.t) for r in out.collect()) == ["2026-01-04 15:00:00", "2026-01-04 15:01:00"]


def test_live_quotes_of_the_latest_date(spark):
    poll = dt.datetime(2026, 1, 5, 16)
    raw = _quotes(
        spark,
        [("AAAAA", "2026-01-04T15:00:00", "1", poll), ("AAAAA", "2026-01-05T15:00:00", "12.5", poll), ("AAAAA", "2026-01-05T15:00:00", "12.5", poll), ("BBBBB", "2026-01-05T11:00:00", "", poll)],
    )
    staged = stage_quotes(raw, RUN)
    assert sorted((r.stock_symbol, r.closing_price) for r in staged.collect()) == [("AAAAA", "12.5"), ("AAAAA", "12.5"), ("BBBBB", "")]
    typed = sorted((r.stock_symbol, r.closing_price and float(r.closing_price)) for r in clean_quotes(staged, RUN).collect())
    assert typed == [("AAAAA", 12.5), ("BBBBB", None)]


@pytest.mark.parametrize("snapshot", ["", "yesterday"])
def test_unreadable_snapshot_time_fails_staging(spark, snapshot):
    poll = dt.datetime(2026, 1, 5, 16)
    raw = _quotes(spark, [("AAAAA", "2026-01-05T15:00:00", "1", poll), ("BBBBB", snapshot, "1", poll)])
    with pytest.raises(Exception, match="as_of_date"):
        stage_quotes(raw, RUN).collect()


def test_extracts_keep_blanks_and_other_dates(spark, tmp_path):
    path = str(tmp_path / "extracts")
    write_dated_csv(spark.createDataFrame([("buy ", "2026-01-04"), (" Sell", "2026-01-05")], "type string, run_date string"), path)
    write_dated_csv(spark.createDataFrame([(" Buy", "2026-01-05")], "type string, run_date string"), path)
    back = spark.read.csv(path, header=True, schema="type string, run_date string")
    assert sorted((r.type, str(r.run_date)) for r in back.collect()) == [(" Buy", "2026-01-05"), ("buy ", "2026-01-04")]
