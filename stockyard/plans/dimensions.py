"""Dimensions: companies, calendar, market sessions and price bands."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.dates import month_name_padded
from stockyard.functions.keys import md5_text

# Price bands of the market: (key, name, lowest price, highest price), both bounds inclusive.
PRICE_BANDS = [
    (1, "Penny Stock", "0.00", "10.00"),
    (2, "Low Tier", "10.01", "50.00"),
    (3, "Mid Tier", "50.01", "200.00"),
    (4, "High Tier", "200.01", "1000.00"),
    (5, "Ultra High Tier", "1000.01", "9999999.99"),
]

PRICE_BAND_SCHEMA = T.StructType(
    [
        T.StructField("price_band_key", T.IntegerType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("min_price", T.DecimalType(10, 2)),
        T.StructField("max_price", T.DecimalType(10, 2)),
    ]
)


def dim_company(live: DataFrame) -> DataFrame:
    """Distinct (symbol, name) pairs of the live quotes with a symbol."""
    return live.where(F.col("stock_symbol").isNotNull()).select("stock_symbol", "company_name").distinct()


def dim_market(live: DataFrame) -> DataFrame:
    """Distinct session labels; the key hashes NULL as 'UNKNOWN'."""
    labels = live.select(F.col("as_of_date_string").alias("market_session_label")).distinct()
    return labels.select(
        md5_text("market_session_label", null_as="UNKNOWN").alias("market_key"), "market_session_label"
    )


def dim_date(
    spark: SparkSession,
    start: _dt.date = _dt.date(2020, 1, 1),
    end: _dt.date = _dt.date(2030, 12, 31),
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("trade_date")
    )
    d = F.col("trade_date")
    iso_dow = (F.weekday(d) + 1).cast("int")  # Monday 1 ... Sunday 7
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name_padded(d).alias("month_name"),
        iso_dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def dim_price_band(spark: SparkSession) -> DataFrame:
    """The five price bands; prices between two bands (such as 10.005) fall in none."""
    rows = [(k, n, Decimal(lo), Decimal(hi)) for k, n, lo, hi in PRICE_BANDS]
    return spark.createDataFrame(rows, PRICE_BAND_SCHEMA)
