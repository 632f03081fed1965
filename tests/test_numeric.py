"""Exact rounding helpers against Python's fractions, including halves and negative values."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockyard.functions.numeric import exact_mean, exact_ratio


def _half_away(fr: Fraction, scale: int) -> Decimal:
    scaled = fr * 10**scale
    whole, rest = divmod(abs(scaled.numerator), scaled.denominator)
    if 2 * rest >= scaled.denominator:
        whole += 1
    sign = -1 if scaled < 0 else 1
    return Decimal(sign * whole).scaleb(-scale)


PAIRS = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**6), 10**6).filter(lambda d: d != 0)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(PAIRS, st.integers(0, 6))
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", scale)).collect()]
    want = [_half_away(Fraction(n, d), scale) for n, d in pairs]
    assert got == want


def test_exact_ratio_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (2, 3), (7, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 0)).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(0), Decimal(1), None, None]


def test_exact_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(Decimal("1.0000"),), (Decimal("2.0000"),), (None,), (Decimal("2.0001"),)], "x decimal(18,4)")
    got = df.agg(exact_mean("x", 4).alias("m")).first().m
    assert got == Decimal("1.6667")
    empty = df.where(F.lit(False)).agg(exact_mean("x", 4).alias("m")).first().m
    assert empty is None


DECIMALS = st.lists(
    st.one_of(st.none(), st.decimals(min_value=-(10**9), max_value=10**9, places=4, allow_nan=False, allow_infinity=False)),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(DECIMALS, st.integers(0, 6))
def test_exact_mean_rounds_once(spark, values, scale):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,4)")
    got = df.agg(exact_mean("x", scale).alias("m")).first().m
    present = [Fraction(v) for v in values if v is not None]
    want = _half_away(sum(present) / len(present), scale) if present else None
    assert got == want
