"""Historical reports over the whole quote history, per (symbol, name) pair."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.numeric import exact_mean, safe_pct
from stockyard.operators.ranking import top_and_bottom, top_n

PAIR = ["stock_symbol", "company_name"]


def _pair_tie_break() -> list:
    """Order that settles ties between (symbol, company) groups."""
    return [F.col("stock_symbol").asc_nulls_last(), F.col("company_name").asc_nulls_last()]


def historical_market_summary(history: DataFrame) -> DataFrame:
    """One row for the whole history, even when it is empty."""
    pc = F.col("percent_change")
    return history.agg(
        F.countDistinct("stock_symbol").alias("total_stocks"),
        F.countDistinct("trade_date").alias("no_of_day"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0))).cast("bigint").alias("total_volume"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(T.DecimalType(32, 4)).alias("total_amount"),
        exact_mean(pc, 6, T.DecimalType(24, 6)).alias("avg_return"),
        F.sum(F.when(pc > 0, 1).otherwise(0)).cast("bigint").alias("gain_stocks"),
        F.sum(F.when(pc < 0, 1).otherwise(0)).cast("bigint").alias("loss_stocks"),
    )


def historical_top_turnover(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the highest total traded amount (NULL amounts count as 0)."""
    amt = F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(22, 4)))
    groups = history.groupBy(*PAIR).agg(
        F.countDistinct("trade_date").alias("no_of_day"),
        F.sum(amt).cast(T.DecimalType(32, 4)).alias("total_amount"),
        exact_mean(amt, 2, T.DecimalType(24, 2)).alias("avg_amount"),
        F.max(amt).cast(T.DecimalType(22, 4)).alias("max_amount"),
    )
    return top_n(groups, [F.col("total_amount").desc(), *_pair_tie_break()], n)


def historical_top_volume(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the highest total volume (NULL volumes count as 0)."""
    vol = F.coalesce(F.col("volume"), F.lit(0).cast("bigint"))
    groups = history.groupBy(*PAIR).agg(
        F.countDistinct("trade_date").alias("no_of_day"),
        F.sum(vol).cast("bigint").alias("total_volume"),
        exact_mean(vol, 2, T.DecimalType(24, 2), integral=True).alias("avg_volume"),
        F.max(vol).cast("bigint").alias("max_volume"),
    )
    return top_n(groups, [F.col("total_volume").desc(), *_pair_tie_break()], n)


def historical_volatility(history: DataFrame, n: int = 10, periods: int = 252) -> DataFrame:
    """The ``n`` pairs with the highest annualised standard deviation of daily percent change."""
    pc = F.col("percent_change")
    sd = F.stddev_samp(pc.cast("double"))
    groups = (
        history.where(pc.isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.countDistinct("trade_date").alias("total_trading_days"),
            F.round(sd, 6).alias("daily_volatility_sd"),
            F.round(sd * F.lit(math.sqrt(periods)), 6).alias("annualized_volatility_sd"),
            exact_mean(pc, 6).cast("double").alias("avg_daily_return_pct"),
            F.max(pc).cast(T.DecimalType(18, 4)).alias("max_single_day_gain_pct"),
        )
        .where(F.col("total_trading_days") > 1)
    )
    return top_n(groups, [F.col("annualized_volatility_sd").desc_nulls_last(), *_pair_tie_break()], n)


def historical_movers(history: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` pairs with the highest and the ``n`` with the lowest average daily percent change."""
    pc = F.col("percent_change")
    groups = history.groupBy(*PAIR).agg(
        F.countDistinct("trade_date").alias("no_of_day"),
        exact_mean(pc, 6, T.DecimalType(24, 6)).alias("avg_percent_change"),
        F.count_if(pc > 0).alias("gain_days"),
        F.count_if(pc < 0).alias("loss_days"),
        exact_mean("difference_rs", 6, T.DecimalType(24, 6)).alias("change_rs"),
        exact_mean("volume", 2, T.DecimalType(24, 2), integral=True).alias("avg_volume"),
    )
    avg = F.col("avg_percent_change")
    return top_and_bottom(
        groups,
        [avg.desc_nulls_last(), *_pair_tie_break()],
        [avg.asc_nulls_last(), *_pair_tie_break()],
        n,
    )


def historical_range_volatility(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the highest average intraday range relative to the previous close."""
    rows = history.where(F.col("max_price").isNotNull() & F.col("min_price").isNotNull())
    r = F.col("max_price") - F.col("min_price")
    rows = rows.select(*PAIR, "trade_date", r.alias("__r"), safe_pct(r, "previous_closing").alias("__v"))
    groups = rows.groupBy(*PAIR).agg(
        F.countDistinct("trade_date").alias("no_of_day"),
        exact_mean("__r", 4, T.DecimalType(24, 4)).alias("avg_true_range"),
        exact_mean("__v", 15).alias("__avg_v"),
        F.max("__v").alias("__max_v"),
    )
    board = top_n(groups, [F.col("__avg_v").desc_nulls_last(), *_pair_tie_break()], n)
    return board.select(
        *PAIR,
        "no_of_day",
        "avg_true_range",
        F.round("__avg_v", 4).cast(T.DecimalType(38, 4)).alias("avg_volatility_pct"),
        F.round("__max_v", 4).cast(T.DecimalType(38, 4)).alias("max_volatility_pct"),
        "rank",
    )
