"""Broker models: staged holdings, positions per broker and symbol, and sentiment."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.text import strict_cast
from stockyard.operators.dedup import keep_first
from stockyard.operators.slicing import latest_slice
from stockyard.schemas import SENTIMENT_COLUMNS

POSITION_KEY = ["scraped_date", "symbol", "broker_id", "period_range"]
#: Holdings that a task sorts at once: some 60 MB, which fits its share of a small executor's memory.
HOLDINGS_PER_TASK = 500_000


def scrape_time(col: str = "scraped_at") -> F.Column:
    """Scrape timestamp text read as a timestamp; unreadable text fails the job."""
    c = F.col(col)
    ts = c.try_cast(T.TimestampNTZType())
    return F.when(c.isNull(), F.lit(None).cast(T.TimestampNTZType())).otherwise(
        F.coalesce(ts, F.raise_error(F.concat(F.lit("unreadable scraped_at: "), c)).cast(T.TimestampNTZType()))
    )


def whole_shares(col: str = "quantity") -> F.Column:
    """Quantity rounded to a whole number, halves away from zero, sign kept."""
    return F.round(F.col(col), 0).cast("bigint")


def stage_holdings(raw: DataFrame) -> DataFrame:
    """Typed holdings: absolute whole-share quantity, scrape time and date; text unchanged."""
    ts = scrape_time()
    return raw.select(
        F.col("broker").alias("broker_id"),
        "symbol",
        F.col("type").alias("transaction_type"),
        F.round(F.abs(F.col("quantity")), 0).cast("bigint").alias("quantity"),
        ts.alias("scraped_at"),
        ts.cast("date").alias("scraped_date"),
        "period_range",
    )


def _by_symbol(staged: DataFrame) -> DataFrame:
    """Holdings shuffled by symbol into as many parts as their number asks for.

    Shuffled holdings are several times smaller than the same rows in memory, so parts
    merged by their shuffled size would be too large to sort without spilling to disk.
    """
    parts = max(staged.sparkSession.sparkContext.defaultParallelism, -(-staged.count() // HOLDINGS_PER_TASK))
    return staged.repartition(parts, "symbol")


def broker_positions(staged: DataFrame, latest_only: bool = True) -> DataFrame:
    """Buy, sell and net quantity per (scraped_date, symbol, broker, period).

    Within a scrape date each side keeps its last scrape (latest
    ``scraped_at``, then the smallest quantity); a broker missing from a
    later scrape keeps its earlier row.  Sides are normalised only for the
    sums, so 'Buy' and 'buy ' rows both count; unknown sides add 0.

    Holdings are shuffled once, by symbol: that keeps together all that these
    sums and the reports per symbol group by, so neither shuffles them again.
    """
    last = keep_first(
        latest_slice(staged, "scraped_date").repartition("symbol") if latest_only else _by_symbol(staged),
        ["scraped_date", "symbol", "broker_id", "transaction_type", "period_range"],
        [F.col("scraped_at").desc_nulls_last(), F.col("quantity").asc_nulls_last()],
    )
    side = F.lower(F.trim(F.col("transaction_type")))
    q = F.coalesce(F.col("quantity"), F.lit(0))
    sums = last.groupBy(*POSITION_KEY).agg(
        F.sum(F.when(side == "buy", q).otherwise(0)).cast("bigint").alias("buy_qty"),
        F.sum(F.when(side == "sell", q).otherwise(0)).cast("bigint").alias("sell_qty"),
    )
    return sums.withColumn("net_qty", (F.col("buy_qty") - F.col("sell_qty")).cast("bigint"))


def _pressure(side: F.Column, total: F.Column) -> F.Column:
    pct = F.try_divide(side.cast(T.DecimalType(20, 0)) * F.lit(Decimal(100)), total.cast(T.DecimalType(20, 0)))
    return F.round(pct, 2).cast(T.DecimalType(5, 2))


def broker_sentiment(positions: DataFrame) -> DataFrame:
    """Per (scraped_date, period, symbol): totals, pressures, top three buyers and dumpers, status.

    Brokers are ranked within (scraped_date, symbol) across periods; a rank
    is shown on a period's row only when that broker row has the period.
    """
    part = Window.partitionBy("scraped_date", "symbol")
    ties = [F.col("broker_id").asc_nulls_last(), F.col("period_range").asc_nulls_last()]
    ranked = positions.withColumns(
        {
            "__buyer": F.row_number().over(part.orderBy(F.col("net_qty").desc_nulls_last(), *ties)),
            "__dumper": F.row_number().over(part.orderBy(F.col("net_qty").asc_nulls_last(), *ties)),
        }
    )
    buyer_label = F.concat(F.col("broker_id"), F.lit(" ("), F.col("net_qty").cast("string"), F.lit(")"))
    dumper_label = F.concat(F.col("broker_id"), F.lit(" ("), F.abs(F.col("net_qty")).cast("string"), F.lit(")"))
    totals = ranked.groupBy("scraped_date", "period_range", "symbol").agg(
        F.sum("buy_qty").cast("bigint").alias("total_buy_qty"),
        F.sum("sell_qty").cast("bigint").alias("total_sell_qty"),
        *[F.max(F.when(F.col("__buyer") == i, buyer_label)).alias(f"rank_{i}_buyer") for i in (1, 2, 3)],
        *[F.max(F.when(F.col("__dumper") == i, dumper_label)).alias(f"rank_{i}_dumper") for i in (1, 2, 3)],
    )
    buy = F.col("total_buy_qty").cast(T.DecimalType(20, 0))
    sell = F.col("total_sell_qty").cast(T.DecimalType(20, 0))
    total = buy + sell
    status = (
        F.when((total > 0) & (buy * 100 >= total * 60), F.lit("BULLISH"))
        .when((total > 0) & (sell * 100 >= total * 60), F.lit("BEARISH"))
        .otherwise(F.lit("NEUTRAL"))
    )
    rows = totals.withColumns(
        {
            "weekly_buy_pressure_pct": _pressure(buy, total),
            "weekly_sell_pressure_pct": _pressure(sell, total),
            "sentiment_status": status,
        }
    )
    return rows.select(*SENTIMENT_COLUMNS)


def missed_scrapes(listed: DataFrame, holdings: DataFrame) -> DataFrame:
    """Symbols on the exchange's list of which a scrape date has no holdings, and since when they are missing.

    ``listed`` has the symbols of each stored list with ``fetched_at``; a scrape date goes by the latest list
    up to it. The dates form a table with one row per calendar day.
    """
    scraped = holdings.select("symbol", F.to_date(F.col("scraped_at").try_cast("timestamp_ntz")).alias("scraped_date")).where("scraped_date is not null").distinct()
    lists = listed.select(F.to_date("fetched_at").alias("list_date"), "symbol").distinct()
    days = scraped.select(F.col("scraped_date").alias("day")).distinct().withColumn("scrape", F.lit(1))
    both = days.unionByName(lists.select(F.col("list_date").alias("day")).distinct().withColumn("scrape", F.lit(0)))
    so_far = Window.orderBy("day", "scrape").rowsBetween(Window.unboundedPreceding, 0)
    numbered = both.withColumns({"list_date": F.max(F.when(F.col("scrape") == 0, F.col("day"))).over(so_far), "number": F.sum("scrape").over(so_far)})
    dates = F.broadcast(numbered.where("scrape = 1").select(F.col("day").alias("scraped_date"), "list_date", "number"))
    expected = lists.join(dates, "list_date").select("symbol", "scraped_date", "number", F.lit(False).alias("found"))
    present = scraped.join(dates, "scraped_date").select("symbol", "scraped_date", "number", F.lit(True).alias("found"))
    # One row per symbol and date: found, or expected and missing.
    rows = expected.unionByName(present).groupBy("symbol", "scraped_date", "number").agg(F.max("found").alias("found"))
    before = Window.partitionBy("symbol").orderBy("scraped_date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("found"), F.struct("scraped_date", "number"))).over(before)
    missing = rows.withColumn("last", last).where(~F.col("found"))
    return missing.select("scraped_date", "symbol", F.col("last.scraped_date").alias("last_scraped_date"), (F.col("number") - F.coalesce("last.number", F.lit(0))).alias("missed_dates"))
