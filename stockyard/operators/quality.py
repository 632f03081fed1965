"""Declarative data-quality checks: not-null and uniqueness.

Each check returns rows ``(column_name, check_name, failures)`` computed in one
aggregate pass per table, so checks scale with a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: the number of rows where it is NULL ('' is not NULL)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, failures)").select(
        "column_name", F.lit("not_null").alias("check_name"), F.col("failures").cast("bigint")
    )


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct non-null values occurring more than once."""
    repeated = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(col).alias("column_name"), F.lit("unique").alias("check_name"), F.col("failures").cast("bigint")
    )


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring in more than one row, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(col).alias("column_name"), "value", "occurrences")
    )
