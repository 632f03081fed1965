"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number, 1 to 53 (a Sunday belongs to the preceding Monday's week)."""
    return F.weekofyear(_col(c)).cast("int")


def weekday_label(c: Column | str) -> Column:
    """Weekday name for the exchange's trading days Sunday to Friday, else 'Weekend/Holiday'."""
    dow = F.dayofweek(_col(c))  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 7, F.lit("Weekend/Holiday")).otherwise(F.date_format(_col(c), "EEEE"))


def month_name_padded(c: Column | str) -> Column:
    """Full month name blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(c), "MMMM"), 9, " ")


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", _col(c)).cast("date")
