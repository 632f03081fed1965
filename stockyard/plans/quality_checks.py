"""The fifteen declared checks on the company, live quote and share history models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.quality import check_not_null, check_unique

COMPANY_NOT_NULL = ["company_id", "company_name"]
QUOTE_NOT_NULL = ["stock_symbol", "company_name", "as_of_date", "trade_date", "loaded_at"]
HISTORY_NOT_NULL = ["stock_date_key", "stock_symbol", "company_name", "as_of_date", "trade_date", "loaded_at"]


def _tag(model: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(model).alias("model"), "column_name", "check_name", "failures")


def company_checks(companies: DataFrame) -> DataFrame:
    return _tag("clean_companies", check_not_null(companies, COMPANY_NOT_NULL)).unionByName(
        _tag("clean_companies", check_unique(companies, "company_id"))
    )


def quote_checks(live: DataFrame) -> DataFrame:
    return _tag("clean_quotes", check_not_null(live, QUOTE_NOT_NULL))


def share_history_checks(history: DataFrame) -> DataFrame:
    return _tag("share_history", check_not_null(history, HISTORY_NOT_NULL)).unionByName(
        _tag("share_history", check_unique(history, "stock_date_key"))
    )


def quality_checks(companies: DataFrame, live: DataFrame, share_history: DataFrame) -> DataFrame:
    """All fifteen checks, failing or not, with ``passed = failures = 0``."""
    checks = company_checks(companies).unionByName(quote_checks(live)).unionByName(
        share_history_checks(share_history)
    )
    return checks.withColumn("passed", F.col("failures") == 0)
