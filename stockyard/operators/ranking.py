"""Top-n boards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject``: every task keeps
    its own top n and only those reach the final merge, so the numbering
    window afterwards sees at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_and_bottom(
    df: DataFrame,
    top_order: Sequence[Column],
    bottom_order: Sequence[Column],
    n: int,
    labels: tuple[str, str] = ("gainer", "loser"),
    rank_col: str = "rank",
    side_col: str = "side",
) -> DataFrame:
    """Both ends of a ranking as two top-n branches tagged with a side label.

    Two independent branches keep each a bounded top-n; one window with two
    ranks joined by OR would force all rows into a single partition.
    """
    top = top_n(df, top_order, n, rank_col).withColumn(side_col, F.lit(labels[0]))
    bottom = top_n(df, bottom_order, n, rank_col).withColumn(side_col, F.lit(labels[1]))
    return top.unionByName(bottom)
