"""Exact decimal arithmetic helpers.

Spark's ``round`` rounds halves away from zero for decimals and doubles, which
is the rounding the reports specify.  Means are taken as ``sum / count`` in
decimal arithmetic instead of ``avg``, because ``avg`` of a decimal is already
rounded to a fixed scale and a second rounding could move the last digit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded once, halves away from zero, to ``scale`` places.

    ``num`` is a decimal or whole number and ``den`` a positive whole number.
    A floor of the decimal quotient is only an estimate (Spark rounds the
    quotient at its own scale), so the remainder corrects it by one where
    needed and then decides the last digit: no intermediate rounding can move
    it.  NULL when either side is NULL or ``den`` is zero.
    """
    unit = F.lit(Decimal(10**scale))
    d = F.when(_col(den) > 0, _col(den).cast(T.DecimalType(38, 0)))
    a = F.abs(_col(num)) * unit
    q = F.floor(a / d)
    r = a - q * d
    # Differences are compared with zero: comparing two wide decimals of
    # different scales directly can give a wrong answer once their common
    # type needs more than 38 digits.
    q = F.when(r < 0, q - 1).when(r - d >= 0, q + 1).otherwise(q)
    r = a - q * d
    whole = q + F.when(r * 2 - d >= 0, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(_col(num) < 0, -whole).otherwise(whole)
    return (signed.cast(T.DecimalType(38, 0)) / unit).cast(T.DecimalType(38, scale))


def exact_mean(
    c: Column | str, scale: int, out: T.DataType | None = None, integral: bool = False
) -> Column:
    """Aggregate: mean of the non-null values, computed exactly and rounded once.

    Pass ``integral=True`` for integer columns: they are summed as decimals so
    the sum cannot overflow.  NULL when there are no values.
    """
    x = _col(c)
    if integral:
        x = x.cast(T.DecimalType(20, 0))
    mean = rounded_quotient(F.sum(x), F.count(x), scale)
    return mean.cast(out) if out is not None else mean


def safe_pct(num: Column | str, den: Column | str) -> Column:
    """100 x num / den, NULL when den is NULL or zero (unrounded)."""
    return F.try_divide(_col(num) * F.lit(Decimal(100)), _col(den))


def pct_change(new: Column | str, old: Column | str) -> Column:
    """100 x (new - old) / old, NULL when old is NULL or zero (unrounded)."""
    return safe_pct(_col(new) - _col(old), old)


def exact_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` of two whole-number columns rounded once, halves away from zero, to ``scale`` places.

    NULL when either side is NULL or ``den`` is zero.
    """
    whole = T.DecimalType(38, 0)
    n, d = _col(num).cast(whole), _col(den).cast(whole)
    flipped = F.when(d < 0, -n).otherwise(n)
    return rounded_quotient(flipped, F.abs(d), scale)
