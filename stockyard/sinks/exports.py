"""Day-partitioned exports, dated CSV extracts and the holdings lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.schemas import HOLDING_COLUMNS

DAY_PARTS = ["year", "month", "day"]


def _with_day_parts(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col).cast("date")
    return df.withColumns(
        {
            "year": F.date_format(d, "yyyy"),
            "month": F.date_format(d, "MM"),
            "day": F.date_format(d, "dd"),
        }
    )


def export_by_day(df: DataFrame, root: str, date_col: str = "trade_date") -> None:
    """Write ``root/year=YYYY/month=MM/day=DD`` Parquet, replacing only the days present.

    Rows with a NULL date are not written and an empty frame changes nothing
    (dynamic partition overwrite).  The rows are rebalanced on the day columns:
    adaptive execution packs small days into one task and splits a large day
    over several, so no day is written by a single oversized task.
    """
    rows = _with_day_parts(df.where(F.col(date_col).isNotNull()), date_col)
    (
        rows.hint("rebalance", *DAY_PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DAY_PARTS)
        .parquet(root)
    )


def read_day_export(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the year, month and day folder names kept as text."""
    full = T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in DAY_PARTS])
    return spark.read.schema(full).parquet(root)


def export_day_counts(spark: SparkSession, root: str, schema: T.StructType, date_col: str = "trade_date") -> DataFrame:
    """One row per day folder: year, month, day, the date and its row count."""
    back = read_day_export(spark, root, schema)
    return back.groupBy(*DAY_PARTS, date_col).agg(F.count(F.lit(1)).alias("rows"))


def write_dated_csv(df: DataFrame, root: str, date_col: str = "run_date") -> None:
    """Write one headed CSV extract per date under ``root/<date_col>=YYYY-MM-DD``.

    Rewriting a date replaces its extract only (dynamic partition overwrite);
    the date itself is the folder name, not a CSV column.  Rebalancing on the
    date keeps a small date in one headed file and splits a large one into
    several headed part files of the same folder.  Quotes inside a field are
    doubled, as standard CSV readers expect, and blanks around it are kept.
    """
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(date_col)
        .csv(root)
    )


def holdings_for_lake(raw: DataFrame) -> DataFrame:
    """Holdings with whole-share signed ``quantity`` (halves away from zero) and typed ``scraped_at``."""
    return raw.select(
        "broker",
        F.round(F.col("quantity"), 0).cast("bigint").alias("quantity"),
        "type",
        "symbol",
        "period_range",
        F.col("scraped_at").try_cast(T.TimestampNTZType()).alias("scraped_at"),
    )


def append_holdings_lake(raw: DataFrame, root: str, load: str) -> None:
    """Append holdings to the lake table as their own zstd Parquet load; never overwrites others."""
    from stockyard.sinks.tables import append_load

    append_load(holdings_for_lake(raw).select(*HOLDING_COLUMNS), root, load, compression="zstd")
