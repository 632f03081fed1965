"""Market analytics over the quote history and its daily closing snapshots."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.dates import week_start
from stockyard.functions.numeric import exact_mean
from stockyard.operators.slicing import latest_slice
from stockyard.plans.companies import symbol_sectors
from stockyard.plans.dimensions import PRICE_BANDS


def symbol_name_conflicts(history: DataFrame) -> DataFrame:
    """Symbols quoted under more than one exact company name, with the names and date span."""
    rows = history.where(F.col("stock_symbol").isNotNull() & F.col("company_name").isNotNull())
    groups = rows.groupBy("stock_symbol").agg(
        F.countDistinct("company_name").alias("name_count"),
        F.array_sort(F.collect_set("company_name")).alias("names"),
        F.min("trade_date").alias("first_seen"),
        F.max("trade_date").alias("last_seen"),
    )
    return groups.where(F.col("name_count") > 1)


def weekly_ohlcv(snapshots: DataFrame) -> DataFrame:
    """Open, high, low, close and volume per symbol and ISO week (weeks start on Monday)."""
    rows = snapshots.withColumn("week_start", week_start("trade_date"))
    return rows.groupBy("stock_symbol", "week_start").agg(
        F.min_by("opening_price", "trade_date").alias("open_price"),
        F.max("max_price").alias("high_price"),
        F.min("min_price").alias("low_price"),
        F.max_by("closing_price", "trade_date").alias("close_price"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0))).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def sector_daily_summary(snapshots: DataFrame, companies: DataFrame) -> DataFrame:
    """Per trade date and sector: stocks, advancers, decliners, volume, turnover, mean change.

    The symbol-to-sector table has one row per listed symbol; adaptive
    execution broadcasts it when it is small and shuffles it otherwise.
    """
    sectors = symbol_sectors(companies)
    rows = snapshots.join(sectors, "stock_symbol", "left")
    pc = F.col("percent_change")
    return rows.groupBy("trade_date", "sector_id", "sector_name").agg(
        F.countDistinct("stock_symbol").alias("stocks"),
        F.count_if(pc > 0).alias("advancers"),
        F.count_if(pc < 0).alias("decliners"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0))).cast("bigint").alias("total_volume"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(T.DecimalType(32, 4)).alias("total_amount"),
        exact_mean(pc, 6, T.DecimalType(24, 6)).alias("avg_pct_change"),
    )


def price_band(price: F.Column) -> F.Column:
    """Name of the band holding ``price`` (bounds inclusive); NULL in a gap or above all bands."""
    expr = None
    for _, name, lo, hi in PRICE_BANDS:
        cond = (price >= F.lit(Decimal(lo))) & (price <= F.lit(Decimal(hi)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def price_band_distribution(snapshots: DataFrame) -> DataFrame:
    """Count and turnover of the latest day's stocks per price band, plus a NULL band."""
    rows = latest_slice(snapshots, "trade_date").where(F.col("closing_price").isNotNull())
    return rows.groupBy(price_band(F.col("closing_price")).alias("band_name")).agg(
        F.count(F.lit(1)).alias("stocks"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(T.DecimalType(32, 4)).alias("total_amount"),
    )


def market_breadth_line(snapshots: DataFrame) -> DataFrame:
    """Daily advancers, decliners and unchanged with the cumulative advance-decline line.

    The running sum is over one row per trade date, so its single ordered
    window is bounded by the calendar.
    """
    pc = F.col("percent_change")
    daily = snapshots.groupBy("trade_date").agg(
        F.count_if(pc > 0).alias("advancers"),
        F.count_if(pc < 0).alias("decliners"),
        F.count_if(pc == 0).alias("unchanged"),
    )
    line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.withColumn("ad_line", line.cast("bigint"))


def approx_turnover_percentiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of traded amount per trade date.

    ``percentile_approx`` merges per-task sketches, so a large date is never
    sorted in one task; its rank error is at most ``n / accuracy``.
    """
    rows = snapshots.where(F.col("amount").isNotNull())
    amt = F.col("amount")
    per_day = rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy).alias("__p"),
    )
    return per_day.select(
        "trade_date",
        "n_rows",
        *[
            F.col("__p")[i].cast(T.DecimalType(22, 4)).alias(name)
            for i, name in enumerate(["p50_amount", "p90_amount", "p99_amount"])
        ],
    )


def stock_market_beta(snapshots: DataFrame) -> DataFrame:
    """How each stock's daily percent change follows the market's mean change: beta, alpha and squared correlation.

    The market has one row per trade date.  All three are NULL for a stock that
    saw fewer than two different market changes.
    """
    rows = snapshots.where(F.col("percent_change").isNotNull())
    market = rows.groupBy("trade_date").agg(exact_mean("percent_change", 6).cast("double").alias("m"))
    r, m = F.col("percent_change").cast("double"), F.col("m")
    moves = rows.join(market, "trade_date").groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.when(F.min(m) < F.max(m), F.covar_pop(r, m) / F.var_pop(m)).alias("b"),
        F.avg(r).alias("mean_r"),
        F.avg(m).alias("mean_m"),
        F.when((F.min(m) < F.max(m)) & (F.min(r) < F.max(r)), F.pow(F.covar_pop(r, m), 2) / (F.var_pop(r) * F.var_pop(m))).alias("r2"),
    )
    # Adding zero turns a rounded -0.0 into 0.0.
    return moves.select(
        "stock_symbol",
        "trading_days",
        (F.round("b", 6) + 0.0).alias("beta"),
        (F.round(F.col("mean_r") - F.col("b") * F.col("mean_m"), 6) + 0.0).alias("alpha_pct"),
        F.round("r2", 6).alias("r_squared"),
    )


def adjusted_price_history(snapshots: DataFrame) -> DataFrame:
    """Closing prices made comparable across bonus issues, rights issues and splits.

    On the day one takes effect, the stated previous close is no longer the last closing price; their ratio
    is the adjustment, and all earlier prices are multiplied by it.
    """
    days = Window.partitionBy("stock_symbol").orderBy("trade_date")
    stated, last = F.col("previous_closing"), F.lag("closing_price").over(days)
    ratio = F.when((stated > 0) & (last > 0), stated.cast("double") / last.cast("double")).otherwise(1.0)
    rows = snapshots.select("stock_symbol", "trade_date", "closing_price", ratio.alias("adjustment"))
    later = Window.partitionBy("stock_symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("adjustment").over(later), F.lit(1.0))
    return rows.withColumn("adjusted_close", F.col("closing_price").cast("double") * factor)
