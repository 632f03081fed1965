"""Declared schemas of the raw feeds and of the typed quote model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw quote log: every field arrives as text, in this column order.
QUOTE_TEXT_COLUMNS = [
    "stock_symbol",
    "company_name",
    "no_of_transactions",
    "max_price",
    "min_price",
    "opening_price",
    "closing_price",
    "amount",
    "previous_closing",
    "difference_rs",
    "percent_change",
    "volume",
    "ltv",
    "as_of_date",
    "as_of_date_string",
    "trade_date",
]
RAW_QUOTE_COLUMNS = QUOTE_TEXT_COLUMNS + ["data_type"]

# camelCase field of the quote API for each raw column.
QUOTE_JSON_FIELDS = {
    "stock_symbol": "stockSymbol",
    "company_name": "companyName",
    "no_of_transactions": "noOfTransactions",
    "max_price": "maxPrice",
    "min_price": "minPrice",
    "opening_price": "openingPrice",
    "closing_price": "closingPrice",
    "amount": "amount",
    "previous_closing": "previousClosing",
    "difference_rs": "differenceRs",
    "percent_change": "percentChange",
    "volume": "volume",
    "ltv": "ltv",
    "as_of_date": "asOfDate",
    "as_of_date_string": "asOfDateString",
    "trade_date": "tradeDate",
    "data_type": "dataType",
}

PRICE = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(22, 4)

# Target type of each typed quote column; the text columns stay strings.
QUOTE_TYPES = {
    "no_of_transactions": T.LongType(),
    "max_price": PRICE,
    "min_price": PRICE,
    "opening_price": PRICE,
    "closing_price": PRICE,
    "amount": AMOUNT,
    "previous_closing": PRICE,
    "difference_rs": PRICE,
    "percent_change": PRICE,
    "volume": T.LongType(),
    "ltv": PRICE,
    "as_of_date": T.TimestampNTZType(),
    "trade_date": T.DateType(),
}

TYPED_QUOTE_COLUMNS = ["stock_date_key"] + QUOTE_TEXT_COLUMNS + ["loaded_at"]

COMPANY_COLUMNS = ["company_id", "company_name", "stock_symbol", "sector_id", "sector_name"]

COMPANY_JSON_FIELDS = {
    "company_id": "companyId",
    "company_name": "companyName",
    "stock_symbol": "stockSymbol",
    "sector_id": "sectorId",
    "sector_name": "sectorName",
}

RAW_COMPANY = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("sector_id", T.IntegerType()),
        T.StructField("sector_name", T.StringType()),
    ]
)

HOLDING_COLUMNS = ["broker", "quantity", "type", "symbol", "period_range", "scraped_at"]

RAW_HOLDING = T.StructType(
    [
        T.StructField("broker", T.StringType()),
        T.StructField("quantity", AMOUNT),
        T.StructField("type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("period_range", T.StringType()),
        T.StructField("scraped_at", T.StringType()),
    ]
)

RAW_QUOTE = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_QUOTE_COLUMNS]
    + [T.StructField("fetched_at", T.TimestampNTZType())]
)

SENTIMENT_COLUMNS = [
    "scraped_date",
    "period_range",
    "symbol",
    "total_buy_qty",
    "total_sell_qty",
    "weekly_buy_pressure_pct",
    "weekly_sell_pressure_pct",
    "rank_1_buyer",
    "rank_2_buyer",
    "rank_3_buyer",
    "rank_1_dumper",
    "rank_2_dumper",
    "rank_3_dumper",
    "sentiment_status",
]
