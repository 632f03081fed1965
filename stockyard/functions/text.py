"""Validation and strict typing of landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-field patterns of the literals the typed quote model accepts.  Blanks
# around a value are allowed, separators, exponents and letters are not.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
TIMESTAMP_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\s*$"
DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: Column | str) -> Column:
    """'' becomes NULL; every other value, including blanks, is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN) & _col(c).try_cast(T.LongType()).isNotNull()


def is_decimal_text(c: Column | str, dtype: T.DecimalType) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN) & _col(c).try_cast(dtype).isNotNull()


def is_timestamp_text(c: Column | str) -> Column:
    return _col(c).rlike(TIMESTAMP_PATTERN) & _col(c).try_cast(T.TimestampNTZType()).isNotNull()


def is_date_text(c: Column | str) -> Column:
    return _col(c).rlike(DATE_PATTERN) & _col(c).try_cast(T.DateType()).isNotNull()


def is_valid_literal(c: Column | str, dtype: T.DataType) -> Column:
    """Whether non-null text is a valid literal of ``dtype``."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return is_integer_text(c)
    if isinstance(dtype, T.DecimalType):
        return is_decimal_text(c, dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return is_timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return is_date_text(c)
    return F.lit(True)


def strict_cast(c: Column | str, dtype: T.DataType, name: str) -> Column:
    """Cast text to ``dtype``; NULL stays NULL and any invalid literal fails the job."""
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast(dtype))
        .when(is_valid_literal(x, dtype), x.try_cast(dtype))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {dtype.simpleString()} text in {name}: "), x))
            .cast(dtype)
        )
    )
