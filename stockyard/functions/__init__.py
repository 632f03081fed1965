"""Scalar column functions shared by the models (all JVM-side expressions)."""

from stockyard.functions.keys import md5_text, surrogate_key
from stockyard.functions.numeric import (
    exact_mean,
    pct_change,
    safe_pct,
)
from stockyard.functions.text import (
    blank_as_null,
    is_decimal_text,
    is_integer_text,
    is_timestamp_text,
    is_date_text,
    strict_cast,
)
from stockyard.functions.dates import iso_week, month_name_padded, weekday_label

__all__ = [
    "md5_text",
    "surrogate_key",
    "exact_mean",
    "pct_change",
    "safe_pct",
    "blank_as_null",
    "is_decimal_text",
    "is_integer_text",
    "is_timestamp_text",
    "is_date_text",
    "strict_cast",
    "iso_week",
    "month_name_padded",
    "weekday_label",
]
