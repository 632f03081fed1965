"""Joins with SQL null semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` for which ``col NOT IN (other.other_col)`` is true.

    Three-valued logic: an empty ``other`` keeps every row (NULLs included);
    otherwise a NULL ``col`` is never kept, and one NULL in ``other`` keeps
    nothing.  Spark's own null-aware anti join can only broadcast its right
    side; this composition uses an ordinary anti join on the distinct values,
    which adaptive execution broadcasts when small and shuffles otherwise, plus
    two scalar counts.
    """
    o = other.select(F.col(other_col).alias("__v"))
    n_rows = o.select(F.count(F.lit(1))).scalar()
    n_nulls = o.select(F.count_if(F.col("__v").isNull())).scalar()
    values = o.where(F.col("__v").isNotNull()).distinct()
    kept = df.join(values, df[col] == values["__v"], "left_anti")
    return kept.where((n_rows == 0) | ((n_nulls == 0) & F.col(col).isNotNull()))
