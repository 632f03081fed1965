"""Every version of each stored quote with the time it held.

Polls are merged in the order they were fetched. A poll that changes a quote closes the version in force
and opens the next; both are written together, with the other quotes of that day. A table can so be read
as it stood at any time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.operators.dedup import keep_first, nulls_last_order
from stockyard.plans.quotes import QUOTE_KEY, QUOTE_TIE_COLUMNS, type_quotes
from stockyard.schemas import QUOTE_TEXT_COLUMNS
from stockyard.sinks.day_merges import DAY_FOLDER, NO_DAY, read_days, write_days

VERSION_COLUMNS = ["stock_date_key", *QUOTE_TEXT_COLUMNS, "valid_from"]


def polled_quotes(polls: DataFrame) -> DataFrame:
    """Typed quotes of each poll, one per symbol and snapshot, valid from the time of the poll."""
    rows = polls.withColumn("valid_from", F.col("fetched_at").cast("timestamp_ntz"))
    kept = keep_first(rows, [*QUOTE_KEY, "valid_from"], nulls_last_order(QUOTE_TIE_COLUMNS))
    return type_quotes(kept, _dt.datetime.min, keep=("valid_from",)).select(VERSION_COLUMNS)


def with_validity(quotes: DataFrame) -> DataFrame:
    """One row per version: quotes equal to the one before are left out, the others end where the next begins.

    A window holds the polls of one quote, a handful.
    """
    by_time = Window.partitionBy("stock_date_key").orderBy("valid_from")
    values = F.struct(*QUOTE_TEXT_COLUMNS)
    changed = quotes.withColumn("__same", F.lag(values).over(by_time).eqNullSafe(values)).where("not __same").drop("__same")
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_time))


def merge_versions(polls: DataFrame, target: str) -> None:
    """Merge raw quote rows of polls no older than those stored at ``target``; merging a poll again changes nothing.

    Only the snapshot days that the polls mention are read and rewritten.
    """
    day = F.coalesce(F.to_date("as_of_date").cast("string"), F.lit(NO_DAY))
    fresh = polled_quotes(polls)
    touched = [r[0] for r in fresh.select(day).distinct().collect()]
    if not touched:
        return
    stored = read_days(polls.sparkSession, target, touched)
    if stored is not None:
        both = stored.select(VERSION_COLUMNS).unionByName(fresh)
        fresh = keep_first(both, ["stock_date_key", "valid_from"], nulls_last_order(QUOTE_TEXT_COLUMNS))
    write_days(with_validity(fresh).withColumn(DAY_FOLDER, day), target)


def read_versions(spark: SparkSession, target: str) -> DataFrame | None:
    """All stored versions; None if there are none."""
    return read_days(spark, target)


def read_as_of(spark: SparkSession, target: str, time: _dt.datetime) -> DataFrame | None:
    """The quotes that were in force at ``time``."""
    versions = read_versions(spark, target)
    at = F.lit(time.isoformat()).cast("timestamp_ntz")
    return None if versions is None else versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
