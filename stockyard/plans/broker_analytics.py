"""Broker analytics: leaderboards, market share, buying streaks, reach and forward returns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.numeric import exact_mean, exact_ratio, pct_change
from stockyard.operators.dedup import keep_first


def broker_leaderboard(positions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` net-buying brokers across all symbols for each period."""
    per_broker = positions.groupBy("period_range", "broker_id").agg(
        F.sum("buy_qty").cast("bigint").alias("buy_qty"),
        F.sum("sell_qty").cast("bigint").alias("sell_qty"),
        F.sum("net_qty").cast("bigint").alias("net_qty"),
        F.countDistinct("symbol").alias("symbols"),
    )
    w = Window.partitionBy("period_range").orderBy(F.col("net_qty").desc(), F.col("broker_id").asc_nulls_last())
    ranked = per_broker.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def broker_market_share(positions: DataFrame) -> DataFrame:
    """Each broker's share of the gross quantity traded per scrape date."""
    gross = positions.groupBy("scraped_date", "broker_id").agg(
        F.sum(F.col("buy_qty") + F.col("sell_qty")).cast("bigint").alias("gross_qty")
    )
    day_total = F.sum("gross_qty").over(Window.partitionBy("scraped_date"))
    share = F.try_divide(
        F.col("gross_qty").cast(T.DecimalType(20, 0)) * F.lit(Decimal(100)), day_total.cast(T.DecimalType(20, 0))
    )
    return gross.withColumn("share_pct", F.round(share, 4).cast(T.DecimalType(38, 4)))


def broker_net_streaks(positions: DataFrame) -> DataFrame:
    """Longest run of consecutive scrape dates of a symbol on which a broker was a net buyer.

    Gaps and islands: dates are numbered per symbol, the positive dates per
    (symbol, broker); their difference is constant along a run.
    """
    known = positions.where(F.col("symbol").isNotNull() & F.col("scraped_date").isNotNull())
    daily = known.groupBy("symbol", "broker_id", "scraped_date").agg(F.sum("net_qty").alias("net"))
    # Every scrape date of a symbol has a row here, so their dense rank numbers the dates.
    day = F.dense_rank().over(Window.partitionBy("symbol").orderBy("scraped_date"))
    positive = daily.withColumn("__day", day).where(F.col("net") > 0)
    run_id = F.col("__day") - F.row_number().over(
        Window.partitionBy("symbol", "broker_id").orderBy("__day")
    )
    runs = (
        positive.withColumn("__run", run_id)
        .groupBy("symbol", "broker_id", "__run")
        .agg(F.count(F.lit(1)).cast("int").alias("longest_streak"), F.max("scraped_date").alias("streak_end"))
    )
    best = keep_first(
        runs,
        ["symbol", "broker_id"],
        [F.col("longest_streak").desc(), F.col("streak_end").desc()],
    )
    return best.select("symbol", "broker_id", "longest_streak", "streak_end")


def approx_broker_reach(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct symbols per broker from mergeable HLL sketches.

    Sketches are built per task and merged, so the hot broker never gathers
    its rows in one place; small counts are held exactly by the sketch's
    list mode, large ones within about 1% (lg_k 14).
    """
    rows = raw.where(F.col("broker").isNotNull() & F.col("symbol").isNotNull())
    return rows.groupBy("broker").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("symbol"), lg_k)).cast("bigint").alias("approx_symbols")
    )


def sentiment_forward_returns(sentiment: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Average next-trading-day return after each sentiment status, and the share that rose.

    An as-of join written as one ordered pass per symbol: snapshots and
    sentiment rows are unioned, and each sentiment row takes the last close
    on or before its date and the first close after it.
    """
    quotes = snapshots.select(
        F.col("stock_symbol").alias("symbol"),
        F.col("trade_date").alias("__d"),
        F.lit(0).alias("__kind"),
        F.struct(F.col("closing_price").alias("c")).alias("__close"),
        F.lit(None).cast("string").alias("sentiment_status"),
    )
    signals = sentiment.select(
        "symbol",
        F.col("scraped_date").alias("__d"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast("struct<c:decimal(18,4)>").alias("__close"),
        "sentiment_status",
    )
    w = Window.partitionBy("symbol").orderBy("__d", "__kind")
    # Read backwards, the first close after a signal is the last one before it: a running value.
    backwards = Window.partitionBy("symbol").orderBy(F.desc("__d"), F.desc("__kind"))
    both = quotes.unionByName(signals)
    marked = both.select(
        "__kind",
        "sentiment_status",
        F.last("__close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__c0"),
        F.last("__close", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("__c1"),
    ).where(F.col("__kind") == 1)
    fwd = pct_change(F.col("__c1.c"), F.col("__c0.c"))
    rows = marked.select("sentiment_status", fwd.alias("__fwd"))
    return rows.groupBy("sentiment_status").agg(
        F.count("__fwd").alias("signals"),
        exact_mean("__fwd", 4).cast("double").alias("avg_forward_pct"),
        F.round(
            F.try_divide(F.count_if(F.col("__fwd") > 0) * F.lit(Decimal(100)), F.count("__fwd").cast(T.DecimalType(20, 0))),
            2,
        )
        .cast("double")
        .alias("hit_rate_pct"),
    )


def brokers_buying_together(positions: DataFrame) -> DataFrame:
    """Pairs of brokers that were net buyers of the same symbols on the same dates, with their overlap.

    The buyers of one symbol and date are a short list, at most one entry per
    broker; equal lists are counted before they are unfolded into pairs.
    """
    net = positions.where(F.col("broker_id").isNotNull()).groupBy("scraped_date", "symbol", "broker_id").agg(F.sum("net_qty").alias("net"))
    buyers = net.where("net > 0").groupBy("scraped_date", "symbol").agg(F.array_sort(F.collect_list("broker_id")).alias("buyers"))
    lists = buyers.groupBy("buyers").agg(F.count(F.lit(1)).alias("times"))
    first = lists.select("buyers", "times", F.posexplode("buyers").alias("at", "broker_a"))
    later = F.slice(F.col("buyers"), F.col("at") + 2, F.size("buyers"))
    # A broker paired with itself stands for all it bought.
    pairs = first.select("times", "broker_a", F.explode(F.concat(F.array("broker_a"), later)).alias("broker_b"))
    counts = pairs.groupBy("broker_a", "broker_b").agg(F.sum("times").cast("bigint").alias("times"))
    alone = counts.where("broker_a = broker_b")
    both = counts.where("broker_a < broker_b").withColumnRenamed("times", "bought_together")
    joined = both.join(alone.select("broker_a", F.col("times").alias("bought_a")), "broker_a").join(
        alone.select("broker_b", F.col("times").alias("bought_b")), "broker_b"
    )
    either = F.col("bought_a") + F.col("bought_b") - F.col("bought_together")
    overlap = exact_ratio(F.col("bought_together") * 100, either, 4).cast(T.DecimalType(7, 4))
    return joined.select("broker_a", "broker_b", "bought_a", "bought_b", "bought_together", overlap.alias("overlap_pct"))
