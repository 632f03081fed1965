"""Deduplication and gap-free numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import workspace_root


def nulls_last_order(cols: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last, for each column: the total order used to break ties."""
    return [F.col(c).asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a
    ``WindowGroupLimit`` on both sides of the shuffle, so a hot key sends one
    row per map task instead of all of its rows.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dense_ids(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """Add ``out_col`` = 1..n without gaps in ``order`` over the whole table.

    A single global window would run in one task.  Instead the frame is range
    partitioned and sorted, ``monotonically_increasing_id`` numbers rows inside
    each partition (partition index in the high bits), the per-partition row
    counts (one row per partition) give cumulative offsets, and these are
    broadcast back.  The sorted frame is checkpointed first, so both uses see
    the same partitions even if a task is retried.  ``order`` must be total.
    """
    spark = df.sparkSession
    workspace_root(spark)
    sorted_df = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    with_part = sorted_df.withColumn("__part", part)
    counts = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    # One row per partition of the sorted frame: bounded by the shuffle partition count.
    numbered = with_part.join(F.broadcast(offsets), "__part").withColumn(
        out_col,
        (F.col("__offset") + (F.col("__mid") - F.shiftleft(F.col("__part"), 33)) + 1).cast("bigint"),
    )
    return numbered.drop("__mid", "__part", "__offset")
