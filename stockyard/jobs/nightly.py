"""The nightly build: every model in dependency order, checks and export.

The histories take the live rows that are newer than those they hold, and the
historical reports read those histories.  Builds into one lasting warehouse
add a day each; without one, a build starts from empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.context import Run
from stockyard.jobs.ingest import land_broker_pages, land_companies, land_quotes, set_bad_quotes_aside
from stockyard.plans import brokers, companies, daily_reports, dimensions, historical_reports, quotes
from stockyard.plans.history import with_calendar
from stockyard.plans.quality_checks import quality_checks
from stockyard.schemas import SENTIMENT_COLUMNS
from stockyard.session import fresh_dir
from stockyard.sinks.exports import export_by_day
from stockyard.sinks.tables import append_newer, next_load
from stockyard.sources.tables import read_table

MODEL_ORDER = [
    "stage_companies",
    "clean_companies",
    "stage_quotes",
    "clean_quotes",
    "share_history",
    "stock_history",
    "stage_holdings",
    "broker_positions",
    "broker_sentiment",
    "broker_sentiment_history",
    "dim_company",
    "dim_date",
    "dim_market",
    "dim_price_band",
    "daily_market_summary",
    "top_turnover",
    "top_volume",
    "most_volatile",
    "top_movers",
    "untraded_companies",
    "historical_market_summary",
    "historical_top_turnover",
    "historical_top_volume",
    "historical_volatility",
    "historical_movers",
]


def build_all(run: Run) -> dict[str, DataFrame]:
    """Build and write every model; each reads its upstream models back from storage."""
    spark, ts = run.spark, run.ts
    built: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        built[name] = run.write(name, df)
        return built[name]

    def append(df: DataFrame, name: str, col: str) -> DataFrame:
        return append_newer(df, run.path(name), col, next_load(spark, run.path(name)))

    stg_co = put("stage_companies", companies.stage_companies(run.table("company_feed")))
    comp = put("clean_companies", companies.clean_companies(stg_co, ts))
    stg_q = put("stage_quotes", quotes.stage_quotes(run.table("quote_feed"), ts))
    live = put("clean_quotes", quotes.clean_quotes(stg_q, ts))
    built["share_history"] = append(with_calendar(live), "share_history", "as_of_date")
    history = built["stock_history"] = append(live, "stock_history", "as_of_date")
    stg_h = put("stage_holdings", brokers.stage_holdings(run.table("broker_holdings")))
    pos = put("broker_positions", brokers.broker_positions(stg_h))
    sent = put("broker_sentiment", brokers.broker_sentiment(pos))
    built["broker_sentiment_history"] = append(
        sent.select(*SENTIMENT_COLUMNS, F.lit(ts).cast("timestamp").alias("loaded_at")), "broker_sentiment_history", "scraped_date"
    )
    put("dim_company", dimensions.dim_company(live))
    put("dim_date", dimensions.dim_date(spark))
    put("dim_market", dimensions.dim_market(live))
    put("dim_price_band", dimensions.dim_price_band(spark))
    put("daily_market_summary", daily_reports.daily_market_summary(live))
    put("top_turnover", daily_reports.top_turnover(live))
    put("top_volume", daily_reports.top_volume(live))
    put("most_volatile", daily_reports.most_volatile(live))
    put("top_movers", daily_reports.top_movers(live))
    put("untraded_companies", companies.untraded_companies(comp, live))
    put("historical_market_summary", historical_reports.historical_market_summary(history))
    put("historical_top_turnover", historical_reports.historical_top_turnover(history))
    put("historical_top_volume", historical_reports.historical_top_volume(history))
    put("historical_volatility", historical_reports.historical_volatility(history))
    put("historical_movers", historical_reports.historical_movers(history))
    return built


def build_and_count(run: Run) -> list[tuple[str, int]]:
    """Build all models, run the quality checks and export live quotes by day; rows per stored model."""
    built = build_all(run)
    checks = quality_checks(built["clean_companies"], built["clean_quotes"], built["share_history"])
    run.report("nightly_build", run.write("quality_checks", checks))
    export_by_day(built["clean_quotes"], run.path("live_share_export"))
    return [(name, built[name].count()) for name in MODEL_ORDER]


def nightly_build(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """One build of all twenty-five models; rows per model."""
    return spark.createDataFrame(build_and_count(Run(spark, landing, warehouse)), "model string, rows bigint")


def successive_nightly_builds(spark: SparkSession, landing: str) -> DataFrame:
    """Two builds into one warehouse: up to the day before the latest quotes, then with all rows."""
    quotes_log, holdings = (read_table(spark, landing, name) for name in ("quote_feed", "broker_holdings"))
    latest = quotes_log.select(F.max(quotes.quote_date())).scalar()
    scraped = F.to_date(F.col("scraped_at").try_cast("timestamp_ntz"))
    day_before = {"quote_feed": quotes_log.where(quotes.quote_date() < latest), "broker_holdings": holdings.where(scraped < latest)}
    warehouse = fresh_dir(spark, "warehouse")
    counts = [
        (number, *count)
        for number, given in enumerate((day_before, {}), start=1)
        for count in build_and_count(Run(spark, landing, warehouse, given))
    ]
    return spark.createDataFrame(counts, "run int, model string, rows bigint")


def build_from_landed_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Land the stored responses and pages, set bad rows aside and build all models from the rest; rows per table.

    Quotes that cannot be typed stay in the raw log, but no model reads them.
    """
    run = Run(spark, landing)
    holdings, rejected_pages = land_broker_pages(run)
    bad_quotes, good_quotes = set_bad_quotes_aside(run)
    landed = {"company_feed": land_companies(run), "quote_feed": land_quotes(run), "broker_holdings": holdings}
    rejected = {"quarantine_bad_quotes": bad_quotes, "broker_page_rejects": rejected_pages}
    counts = [("raw", name, table.count()) for name, table in landed.items()]
    counts += [("rejected", name, table.count()) for name, table in rejected.items()]
    build = Run(spark, landing, run.folder, landed | {"quote_feed": good_quotes})
    counts += [("model", *count) for count in build_and_count(build)]
    return spark.createDataFrame(counts, "layer string, table_name string, rows bigint")
