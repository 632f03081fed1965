"""Landing jobs: stored payloads, pages and extracts into raw tables, plus archives and exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.jobs.context import Run
from stockyard.jobs.models import quote_history
from stockyard.plans.landing import load_ledger, split_bad_quotes
from stockyard.plans.quotes import last_of_day
from stockyard.schemas import HOLDING_COLUMNS, RAW_HOLDING, RAW_QUOTE_COLUMNS
from stockyard.sinks import exports as lake
from stockyard.sinks.exports import (
    export_by_day,
    export_day_counts,
    write_dated_csv,
)
from stockyard.sinks.tables import append_load, load_id, read_loads, replace_table
from stockyard.sources import extracts, pages, payloads
from stockyard.sources.connectors import read_avro, write_avro


def land_companies(run: Run) -> DataFrame:
    """Replace the raw company table with the latest fetch of the company-list API."""
    fetch = payloads.latest_company_fetch(run.table("company_payloads"))
    replace_table(payloads.invalid_payloads(fetch, "$.result"), run.path("invalid_company_payloads"))
    return replace_table(payloads.parse_companies(fetch), run.path("company"))


def ingest_company_payloads(spark: SparkSession, landing: str) -> DataFrame:
    """The raw company table after landing the stored company-list responses."""
    return land_companies(Run(spark, landing))


def quote_payload_rows(run: Run) -> DataFrame:
    """Raw text quote rows of every valid stored quote payload, with their payload id."""
    return payloads.parse_quotes(run.table("quote_payloads"))


def land_quotes(run: Run) -> DataFrame:
    """Append the rows of every valid quote payload to the raw quote log, keeping duplicates."""
    stored = run.table("quote_payloads")
    replace_table(payloads.invalid_payloads(stored, "$.result.stocks"), run.path("invalid_quote_payloads"))
    log = run.path("stock_market_data")
    append_load(quote_payload_rows(run).select(*RAW_QUOTE_COLUMNS, "fetched_at"), log, load_id(1))
    return read_loads(run.spark, log)


def ingest_quote_payloads(spark: SparkSession, landing: str) -> DataFrame:
    """The raw quote log after landing the stored quote responses."""
    return land_quotes(Run(spark, landing))


def set_bad_quotes_aside(run: Run) -> tuple[DataFrame, DataFrame]:
    """(quote rows with fields that cannot be typed, the rest), each written to its own table."""
    bad, good = split_bad_quotes(quote_payload_rows(run))
    quarantined = replace_table(
        bad.select("payload_id", "stock_symbol", "as_of_date", "bad_columns"), run.path("quarantined_quotes")
    )
    return quarantined, replace_table(good.select(*RAW_QUOTE_COLUMNS, "fetched_at"), run.path("accepted_quotes"))


def quarantine_bad_quotes(spark: SparkSession, landing: str) -> DataFrame:
    """Quote rows with fields that cannot be typed; the rest go on to typing."""
    return set_bad_quotes_aside(Run(spark, landing))[0]


def ingest_symbol_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Tradable symbols of every stored drop-down page, in page order."""
    run = Run(spark, landing)
    return pages.parse_symbol_list(run.table("symbol_pages"))


def broker_page_rejects(spark: SparkSession, landing: str) -> DataFrame:
    """Stored broker pages rejected for uneven header rows."""
    run = Run(spark, landing)
    return pages.broker_page_rejects(run.table("broker_pages"))


def land_broker_pages(run: Run) -> tuple[DataFrame, DataFrame]:
    """(raw holdings log, rejected pages) from stored broker pages, which also go to dated CSV extracts."""
    parsed = replace_table(pages.parse_broker_pages(run.table("broker_pages")), run.path("parsed_broker_pages"))
    rejects = replace_table(pages.rejects_of_parsed(parsed), run.path("broker_page_rejects"))
    rows = replace_table(pages.holdings_of_parsed(parsed), run.path("broker_page_holdings"))
    write_dated_csv(
        rows.withColumn("run_date", F.col("scraped_at").cast("date")), run.path("holding_extracts")
    )
    log = run.path("broker_holding")
    append_load(rows, log, load_id(1))
    return read_loads(run.spark, log), rejects


def ingest_broker_pages(spark: SparkSession, landing: str) -> DataFrame:
    """The raw holdings log after landing the stored broker pages."""
    return land_broker_pages(Run(spark, landing))[0]


def ingest_holding_extracts(spark: SparkSession, landing: str) -> DataFrame:
    """Holding rows of the latest extract per file, matched by header name, appended to the raw log."""
    run = Run(spark, landing)
    rows = extracts.read_holdings_by_name(extracts.latest_extracts(run.table("holding_extracts")))
    log = run.path("broker_holding")
    append_load(rows, log, load_id(1))
    return read_loads(spark, log)


def ingest_holding_extracts_by_position(spark: SparkSession, landing: str) -> DataFrame:
    """Holding rows of the latest extract per file by field position, malformed lines skipped."""
    run = Run(spark, landing)
    return extracts.read_holdings_by_position(extracts.latest_extracts(run.table("holding_extracts")))


EXTRACT_READ_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in HOLDING_COLUMNS] + [T.StructField("run_date", T.DateType())]
)


def write_holding_extract_files(spark: SparkSession, landing: str) -> DataFrame:
    """One headed CSV extract per scrape date of the raw holdings, counted back from the files."""
    run = Run(spark, landing)
    holdings = run.table("broker_holdings")
    dated = holdings.withColumn(
        "run_date", F.col("scraped_at").try_cast(T.TimestampNTZType()).cast("date")
    ).where(F.col("run_date").isNotNull())
    root = run.path("holding_extracts")
    write_dated_csv(dated.select(*HOLDING_COLUMNS, "run_date"), root)
    back = spark.read.schema(EXTRACT_READ_SCHEMA).option("header", True).option("escape", '"').csv(root)
    return back.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))


def holdings_avro_roundtrip(spark: SparkSession, landing: str) -> DataFrame:
    """Raw holdings archived as Avro and read back unchanged."""
    run = Run(spark, landing)
    path = run.path("broker_holding_avro")
    write_avro(run.table("broker_holdings").select(*[F.col(f.name).cast(f.dataType) for f in RAW_HOLDING]), path)
    return read_avro(spark, path)


def append_holdings_lake(spark: SparkSession, landing: str) -> DataFrame:
    """Raw holdings appended once to an empty zstd lake table, read back; the load is ledgered."""
    run = Run(spark, landing)
    root = run.path("broker_holding_lake")
    raw = run.table("broker_holdings")
    lake.append_holdings_lake(raw, root, load_id(1))
    replace_table(load_ledger(raw), run.path("broker_holding_ledger"))
    return read_loads(spark, root)


def holdings_load_ledger(spark: SparkSession, landing: str) -> DataFrame:
    """Rows added per scrape-date load of the raw holdings and the running total."""
    run = Run(spark, landing)
    return load_ledger(run.table("broker_holdings"))


def _history_schema(history: DataFrame) -> T.StructType:
    return history.schema


def export_quotes_by_day(spark: SparkSession, landing: str) -> DataFrame:
    """Typed quote history exported per day folder, counted back from the folders."""
    run = Run(spark, landing)
    history = quote_history(run)
    root = run.path("live_share_export")
    export_by_day(history, root)
    return export_day_counts(spark, root, _history_schema(history)).select(
        "year", "month", "day", "trade_date", "rows"
    )


def export_quotes_by_day_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Rows per day folder before and after the closing quotes of the last week replace that week's folders."""
    run = Run(spark, landing)
    history = quote_history(run)
    root = run.path("quote_day_export")
    export_by_day(history, root)
    before = replace_table(export_day_counts(spark, root, history.schema), run.path("first_export_counts"))
    week_start = before.select(F.date_sub(F.max("trade_date"), 7)).scalar()
    export_by_day(last_of_day(history.where(F.col("trade_date") >= week_start)), root)
    after = export_day_counts(spark, root, history.schema)
    folder = F.concat(F.lit("year="), "year", F.lit("/month="), "month", F.lit("/day="), "day")
    return after.join(before.select("trade_date", F.col("rows").alias("rows_before")), "trade_date").select(
        folder.alias("folder"), "trade_date", "rows_before", "rows", (F.col("trade_date") >= week_start).alias("replaced")
    )


def export_recent_quotes(
    spark: SparkSession, landing: str, today: _dt.date | None = None, days: int = 7
) -> DataFrame:
    """Only the last ``days`` calendar days of typed quote history before ``today``, per day folder."""
    from stockyard.operators.slicing import trailing_days

    run = Run(spark, landing)
    history = quote_history(run)
    root = run.path("recent_share_export")
    export_by_day(trailing_days(history, "trade_date", days, today), root)
    return export_day_counts(spark, root, _history_schema(history)).select(
        "year", "month", "day", "trade_date", "rows"
    )
