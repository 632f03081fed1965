"""Incremental histories: share history, stock history and broker sentiment history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockyard.functions.dates import iso_week, weekday_label
from stockyard.schemas import TYPED_QUOTE_COLUMNS


def with_calendar(typed: DataFrame) -> DataFrame:
    """Typed quotes plus ``no_of_weeks`` (ISO week) and ``no_of_days`` (weekday name), ``loaded_at`` last."""
    cols = [c for c in TYPED_QUOTE_COLUMNS if c != "loaded_at"]
    return typed.select(
        *cols,
        iso_week("as_of_date").alias("no_of_weeks"),
        weekday_label("as_of_date").alias("no_of_days"),
        "loaded_at",
    )
