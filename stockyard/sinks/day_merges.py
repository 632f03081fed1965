"""Keyed merges into a history stored by day, where a merge rewrites only the days it touches.

A merge writes the merged rows of its days as a new version folder
``<table>/v=<n>/p=<day>``; readers take each day from its newest complete
version.  The files of other days stay as they are, and a merge that stopped
half way leaves the earlier state readable and can be run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.dedup import keep_first
from stockyard.session import path_exists

DAY_FOLDER = "p"
NO_DAY = "none"


def day_folders(spark: SparkSession, target: str, upto: int | None = None) -> tuple[dict[str, str], int]:
    """The folder that holds each day now, and the number of the last complete version (0 if there is none).

    With ``upto``, as they were when that version was the last.
    """
    if not path_exists(spark, target):
        return {}, 0
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_of(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = {int(s.getPath().getName()[2:]): s.getPath() for s in fs.listStatus(root) if fs.exists(path_of(s.getPath(), "_SUCCESS"))}
    versions = {n: folder for n, folder in versions.items() if upto is None or n <= upto}
    current = {}
    for number in sorted(versions):
        for status in fs.listStatus(versions[number]):
            name = status.getPath().getName()
            if name.startswith(f"{DAY_FOLDER}="):
                current[name.split("=", 1)[1]] = status.getPath().toString()
    return current, max(versions, default=0)


def read_days(spark: SparkSession, target: str, days: Sequence[str] | None = None) -> DataFrame | None:
    """The stored rows of ``days``, or of all days; None if there are none."""
    current, _ = day_folders(spark, target)
    folders = [folder for day, folder in current.items() if days is None or day in days]
    return spark.read.parquet(*folders) if folders else None


def merge_by_day(updates: DataFrame, marks: DataFrame, target: str, key: str, day: str, fetched: str) -> None:
    """Merge ``updates`` into the history: for each ``key`` the row with the greatest ``fetched`` stays.

    ``day`` is a date column that depends on the key alone; NULL is a day of its own.  ``marks`` has one
    row for each day of the updates with ``day_merged_to``, the greatest fetch time seen for that day;
    every stored row of a day carries the greatest of all merges.  Merging the same updates again
    changes nothing.  The days touched are listed in the driver, one entry per calendar day.
    """
    spark = updates.sparkSession
    named = F.coalesce(F.col(day).cast("string"), F.lit(NO_DAY))
    touched = [r[0] for r in marks.select(named).distinct().collect()]
    if not touched:
        return
    stored = read_days(spark, target, touched)
    rows = updates
    if stored is not None:
        rows = stored.drop("day_merged_to").unionByName(updates)
        marks = marks.unionByName(stored.select(day, "day_merged_to"))
    latest = marks.groupBy(named.alias(DAY_FOLDER)).agg(F.max("day_merged_to").alias("day_merged_to"))
    merged = keep_first(rows, [key], [F.col(fetched).desc_nulls_last()]).withColumn(DAY_FOLDER, named)
    # One row per calendar day, so the broadcast side is bounded.
    write_days(merged.join(F.broadcast(latest), DAY_FOLDER), target)


def write_days(rows: DataFrame, target: str, version: int | None = None) -> None:
    """Replace the days that ``rows`` name in their column ``DAY_FOLDER``, all in one step.

    They become version ``version``, or the one after the last.
    """
    if version is None:
        version = day_folders(rows.sparkSession, target)[1] + 1
    rows.hint("rebalance", DAY_FOLDER).write.mode("overwrite").partitionBy(DAY_FOLDER).parquet(f"{target}/v={version}")
