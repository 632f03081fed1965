"""Reports that read the exchange's listing register: sector indices and new listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.numeric import exact_ratio


def sector_periods(listings: DataFrame) -> DataFrame:
    """(stock_symbol, sector_name, since, until): the sector of each symbol from ``since`` to the day before ``until``.

    Of several entries with one effective date, the one entered last counts.
    """
    entries = listings.groupBy("stock_symbol", F.col("effective_from").alias("since")).agg(
        F.max_by("sector_name", "listing_id").alias("sector_name")
    )
    following = F.lead("since").over(Window.partitionBy("stock_symbol").orderBy("since"))
    return entries.withColumn("until", following)


def sector_indices(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Per sector and trade date: stocks, turnover, mean percent change and the index compounded from it.

    Every stock counts in the sector it belonged to on the day.  The index window holds one row per
    trade date of a sector, so it is bounded by the calendar.
    """
    periods = sector_periods(listings).withColumnRenamed("stock_symbol", "__symbol")
    day = F.col("trade_date")
    in_force = (F.col("stock_symbol") == F.col("__symbol")) & (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
    change = F.col("percent_change")
    daily = snapshots.join(periods, in_force, "left").groupBy("sector_name", "trade_date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.sum(F.coalesce("amount", F.lit(0))).cast(T.DecimalType(32, 4)).alias("total_amount"),
        F.try_divide(F.sum(change).cast("double"), F.count(change)).alias("return_pct"),
    )
    so_far = Window.partitionBy("sector_name").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("return_pct", F.lit(0.0)) / 100).over(so_far)
    return daily.withColumn("index_level", 100 * growth)


def new_listing_returns(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """For each symbol listed since the first trade date: its trading days, first, last and highest close, and return."""
    listed = listings.groupBy("stock_symbol").agg(F.min("listing_date").alias("listing_date"))
    new = listed.where(F.col("listing_date") >= snapshots.select(F.min("trade_date")).scalar())
    closes = snapshots.where(F.col("closing_price").isNotNull()).select(F.col("stock_symbol").alias("__symbol"), "trade_date", "closing_price")
    traded = (F.col("stock_symbol") == F.col("__symbol")) & (F.col("trade_date") >= F.col("listing_date"))
    found = new.join(closes, traded, "left").groupBy("stock_symbol", "listing_date").agg(
        F.count("trade_date").alias("trading_days"),
        F.min("trade_date").alias("first_trade_date"),
        F.min_by("closing_price", "trade_date").alias("first_close"),
        F.max("trade_date").alias("last_trade_date"),
        F.max_by("closing_price", "trade_date").alias("last_close"),
        F.max("closing_price").alias("high_close"),
    )
    # Prices have four decimals, so both sides are whole numbers of ten-thousandths.
    gain = (F.col("last_close") - F.col("first_close")) * 1_000_000
    return found.withColumn("return_pct", exact_ratio(gain, F.col("first_close") * 10_000, 4))
