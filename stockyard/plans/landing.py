"""Landing checks: quote rows whose text cannot be typed, and the holdings load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.text import is_valid_literal
from stockyard.schemas import QUOTE_TEXT_COLUMNS, QUOTE_TYPES

TYPED_FIELDS = [c for c in QUOTE_TEXT_COLUMNS if c in QUOTE_TYPES]


def bad_fields(df: DataFrame) -> F.Column:
    """Names, in column order, of the fields that are neither NULL, '' nor a valid literal."""
    flags = [
        F.when(
            F.col(c).isNotNull() & (F.col(c) != "") & ~is_valid_literal(F.col(c), QUOTE_TYPES[c]), F.lit(c)
        )
        for c in TYPED_FIELDS
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_bad_quotes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with ``bad_columns``, rows that can be typed)."""
    marked = rows.withColumn("bad_columns", bad_fields(rows))
    bad = marked.where(F.size("bad_columns") > 0)
    good = marked.where(F.size("bad_columns") == 0).drop("bad_columns")
    return bad, good


def load_ledger(holdings: DataFrame, ts_col: str = "scraped_at") -> DataFrame:
    """Rows added per scrape-date load and the running total (unreadable times are not counted).

    The running total is one ordered window over one row per load date,
    bounded by the calendar.
    """
    d = F.col(ts_col).try_cast(T.TimestampNTZType()).cast("date")
    per_load = holdings.where(d.isNotNull()).groupBy(d.alias("load_date")).agg(
        F.count(F.lit(1)).alias("added_rows")
    )
    total = F.sum("added_rows").over(Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0))
    return per_load.withColumn("total_rows", total.cast("bigint"))
