"""Reports per stock shuffle the holdings, the largest table, only once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.plans import brokers
from stockyard.plans.broker_analytics import broker_net_streaks
from stockyard.plans.broker_reach import daily_brokers
from stockyard.plans.brokers import broker_positions, broker_sentiment, stage_holdings


@pytest.fixture
def holdings(spark):
    days = [("1", 5, "Buy", "2026-01-04 13:30:00"), ("1", 7, "Buy", "2026-01-05 13:30:00"), ("2", -9, "Sell", "2026-01-05 13:30:00")]
    rows = [(broker, quantity, side, symbol, "a week", at) for broker, quantity, side, at in days for symbol in ("AAA", "BBB")]
    return spark.createDataFrame(rows, "broker string, quantity int, type string, symbol string, period_range string, scraped_at string").selectExpr("broker", "cast(quantity as decimal(22,4)) quantity", "type", "symbol", "period_range", "scraped_at")


def _positions(holdings):
    return broker_positions(stage_holdings(holdings), latest_only=False)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sentiment_shuffles_holdings_once(holdings):
    sentiment = broker_sentiment(_positions(holdings))
    assert _shuffles(sentiment) == 1
    got = {(str(r.scraped_date), r.symbol, r.total_buy_qty, r.total_sell_qty, r.rank_1_buyer, r.rank_1_dumper) for r in sentiment.collect()}
    assert got == {row for s in ("AAA", "BBB") for row in [("2026-01-04", s, 5, 0, "1 (5)", "1 (5)"), ("2026-01-05", s, 7, 9, "1 (7)", "2 (9)")]}


def test_sentiment_of_a_streams_cached_batch_shuffles_it_once(holdings):
    batch = holdings.persist()
    try:
        later = broker_sentiment(_positions(batch)).where("scraped_date > date'2026-01-04'")
        assert _shuffles(later) == 1 and later.count() == 2
    finally:
        batch.unpersist()


def test_net_streaks_shuffle_holdings_once(holdings):
    streaks = broker_net_streaks(_positions(holdings))
    assert _shuffles(streaks) == 1
    assert {(r.symbol, r.broker_id, r.longest_streak) for r in streaks.collect()} == {("AAA", "1", 2), ("BBB", "1", 2)}


def test_daily_brokers_shuffle_holdings_once(holdings):
    summary = daily_brokers(_positions(holdings))
    assert _shuffles(summary) == 1 and summary.count() == 6


def test_parts_of_the_shuffle_grow_with_the_holdings(spark, holdings, monkeypatch):
    many = holdings.drop("symbol").crossJoin(spark.range(200).select(F.concat(F.lit("S"), "id").alias("symbol")))
    monkeypatch.setattr(brokers, "HOLDINGS_PER_TASK", 60)
    parts = _positions(many).groupBy(F.spark_partition_id().alias("part")).count().collect()
    # 1,200 holdings in 20 parts; merged by their few shuffled bytes they would all be sorted in one.
    assert 10 < len(parts) <= 20 and sum(r["count"] for r in parts) == 600
