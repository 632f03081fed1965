"""Daily reports over the live quotes: market summary and the latest-day boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.numeric import exact_mean, safe_pct
from stockyard.operators.ranking import top_and_bottom, top_n
from stockyard.operators.slicing import latest_slice

def _tie_break() -> list:
    """Order that settles ties on a board: symbol, company name, snapshot date."""
    return [
        F.col("stock_symbol").asc_nulls_last(),
        F.col("company_name").asc_nulls_last(),
        F.col("as_of_date").asc_nulls_last(),
    ]


def daily_market_summary(live: DataFrame) -> DataFrame:
    """Per trade date: stocks traded, volume, turnover, average return, gaining and losing rows."""
    pc = F.col("percent_change")
    return live.groupBy("trade_date").agg(
        F.countDistinct("stock_symbol").alias("total_stocks"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(T.DecimalType(32, 4)).alias("total_amount"),
        exact_mean(pc, 6, T.DecimalType(24, 6)).alias("avg_return"),
        F.count_if(pc > 0).alias("gainers"),
        F.count_if(pc < 0).alias("losers"),
    )


def _latest(live: DataFrame) -> DataFrame:
    return latest_slice(live, "trade_date")


def top_turnover(live: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` live rows of the latest trade date with the highest traded amount."""
    rows = _latest(live).where(F.col("amount").isNotNull())
    board = top_n(rows, [F.col("amount").desc(), *_tie_break()], n)
    return board.select(
        "stock_symbol",
        "company_name",
        "trade_date",
        "amount",
        "closing_price",
        "percent_change",
        F.col("difference_rs").alias("change_rs"),
        "rank",
    )


def top_volume(live: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` live rows of the latest trade date with the highest volume."""
    rows = _latest(live).where(F.col("volume").isNotNull())
    board = top_n(rows, [F.col("volume").desc(), *_tie_break()], n)
    return board.select(
        "stock_symbol",
        "company_name",
        "trade_date",
        "volume",
        "closing_price",
        "percent_change",
        F.col("difference_rs").alias("change_rs"),
        "rank",
    )


def most_volatile(live: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` live rows with the widest intraday range relative to the previous close."""
    rows = _latest(live).where(F.col("max_price").isNotNull() & F.col("min_price").isNotNull())
    rows = rows.withColumn("true_range", F.col("max_price") - F.col("min_price")).withColumn(
        "__v", safe_pct("true_range", "previous_closing")
    )
    board = top_n(rows, [F.col("__v").desc_nulls_last(), *_tie_break()], n)
    return board.select(
        "stock_symbol",
        "company_name",
        "trade_date",
        "max_price",
        "min_price",
        F.col("true_range").cast(T.DecimalType(19, 4)),
        F.round("__v", 4).cast(T.DecimalType(38, 4)).alias("volatility_pct"),
        "percent_change",
        "volume",
        "rank",
    )


def top_movers(live: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest gainers and losers by percent change on the latest trade date."""
    rows = _latest(live).where(F.col("percent_change").isNotNull())
    board = top_and_bottom(
        rows,
        [F.col("percent_change").desc(), *_tie_break()],
        [F.col("percent_change").asc(), *_tie_break()],
        n,
    )
    return board.select(
        "stock_symbol",
        "company_name",
        "trade_date",
        "previous_closing",
        "closing_price",
        "percent_change",
        F.col("difference_rs").alias("change_rs"),
        "volume",
        "rank",
        "side",
    )
