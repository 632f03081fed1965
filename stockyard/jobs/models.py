"""Jobs that build the warehouse models from a landing folder of raw tables.

Every job takes ``(spark, landing)``, where ``landing`` holds one Parquet
dataset per raw feed (``company_feed``, ``quote_feed``, ``broker_holdings``
...), writes the tables its model owns under a fresh run folder of the shared
workspace, and returns the model's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.context import Run
from stockyard.plans import brokers, companies, daily_reports, dimensions, historical_reports, quotes
from stockyard.plans.history import with_calendar
from stockyard.plans.quality_checks import company_checks, quote_checks, share_history_checks
from stockyard.schemas import SENTIMENT_COLUMNS
from stockyard.sinks.tables import append_newer, load_id


# ---- shared inputs -------------------------------------------------------


def live_quotes(run: Run) -> DataFrame:
    """Typed live quotes of the latest quote date."""
    return quotes.clean_quotes(quotes.stage_quotes(run.table("quote_feed"), run.ts), run.ts)


def quote_history(run: Run) -> DataFrame:
    """Typed quotes of every quote date (the history)."""
    return quotes.clean_quotes_backfill(run.table("quote_feed"), run.ts)


def company_rows(run: Run) -> DataFrame:
    return companies.clean_companies(companies.stage_companies(run.table("company_feed")), run.ts)


def latest_positions(run: Run) -> DataFrame:
    return brokers.broker_positions(brokers.stage_holdings(run.table("broker_holdings")))


def all_positions(run: Run) -> DataFrame:
    return brokers.broker_positions(brokers.stage_holdings(run.table("broker_holdings")), latest_only=False)


# ---- staging and intermediate ------------------------------------------


def stage_companies(spark: SparkSession, landing: str) -> DataFrame:
    """Raw company list as the five company columns, unchanged."""
    run = Run(spark, landing)
    return run.write("stage_companies", companies.stage_companies(run.table("company_feed")))


def clean_companies(spark: SparkSession, landing: str) -> DataFrame:
    """One row per source company id, renumbered 1..n; checks ids and names."""
    run = Run(spark, landing)
    out = run.write("clean_companies", company_rows(run))
    run.report("clean_companies", company_checks(out))
    return out


def stage_quotes(spark: SparkSession, landing: str) -> DataFrame:
    """Raw quote rows of the latest quote date, as text, with ``loaded_at``."""
    run = Run(spark, landing)
    return run.write("stage_quotes", quotes.stage_quotes(run.table("quote_feed"), run.ts))


def clean_quotes(spark: SparkSession, landing: str) -> DataFrame:
    """Typed live quotes with ``stock_date_key``; checks the not-null columns."""
    run = Run(spark, landing)
    out = run.write("clean_quotes", live_quotes(run))
    run.report("clean_quotes", quote_checks(out))
    return out


def clean_quotes_backfill(spark: SparkSession, landing: str) -> DataFrame:
    """Typed quotes of every quote date in one pass."""
    run = Run(spark, landing)
    return quote_history(run)


def stage_holdings(spark: SparkSession, landing: str) -> DataFrame:
    """Typed holdings with absolute whole-share quantities."""
    run = Run(spark, landing)
    return run.write("stage_holdings", brokers.stage_holdings(run.table("broker_holdings")))


def broker_positions(spark: SparkSession, landing: str) -> DataFrame:
    """Buy, sell and net positions per broker, symbol and period on the latest scrape date."""
    run = Run(spark, landing)
    return run.write("broker_positions", latest_positions(run))


def broker_positions_backfill(spark: SparkSession, landing: str) -> DataFrame:
    """Buy, sell and net positions for every scrape date."""
    run = Run(spark, landing)
    return all_positions(run)


# ---- incremental histories ----------------------------------------------


def _first_run_and_replay(run: Run, name: str, rows: DataFrame, col: str) -> DataFrame:
    target = run.path(name)
    append_newer(rows, target, col, load_id(1))
    return append_newer(rows, target, col, load_id(2))


def share_history(spark: SparkSession, landing: str) -> DataFrame:
    """Share history after a first run over an empty target and a replay of the same input."""
    run = Run(spark, landing)
    rows = with_calendar(quote_history(run))
    out = _first_run_and_replay(run, "share_history", rows, "as_of_date")
    run.report("share_history", share_history_checks(out))
    return out


def stock_history(spark: SparkSession, landing: str) -> DataFrame:
    """Stock history fact after a first run and a replay (the replay adds nothing)."""
    run = Run(spark, landing)
    return _first_run_and_replay(run, "stock_history", quote_history(run), "as_of_date")


def broker_sentiment(spark: SparkSession, landing: str) -> DataFrame:
    """Broker sentiment per symbol and period on the latest scrape date."""
    run = Run(spark, landing)
    return run.write("broker_sentiment", brokers.broker_sentiment(latest_positions(run)))


def broker_sentiment_history(spark: SparkSession, landing: str) -> DataFrame:
    """Sentiment history as daily runs in scrape-date order would leave it.

    Each date's sentiment depends on that date's positions alone, and dates
    arrive in ascending order, so every date passes the strictly-newer test
    of its own run: one append of the sentiment of all dates gives the same
    rows as one run per date, in a single job.  A replay then adds nothing.
    """
    run = Run(spark, landing)
    rows = brokers.broker_sentiment(all_positions(run)).withColumn(
        "loaded_at", F.lit(run.ts).cast("timestamp")
    ).select(*SENTIMENT_COLUMNS, "loaded_at")
    return _first_run_and_replay(run, "broker_sentiment_history", rows, "scraped_date")


def broker_positions_history(spark: SparkSession, landing: str) -> DataFrame:
    """Positions history as daily runs in scrape-date order would leave it, for other broker reports to read.

    As with the sentiment history, one append of all dates equals one run per date.
    """
    run = Run(spark, landing)
    rows = all_positions(run).withColumn("loaded_at", F.lit(run.ts).cast("timestamp"))
    return _first_run_and_replay(run, "broker_positions_history", rows, "scraped_date")


def quote_revisions(spark: SparkSession, landing: str) -> DataFrame:
    """Values of quote snapshots that later polls changed; the histories keep the first ones."""
    return quotes.quote_revisions(Run(spark, landing).table("quote_feed"))


def company_identities(spark: SparkSession, landing: str) -> DataFrame:
    """One record per real company of the raw company list."""
    return companies.company_identities(Run(spark, landing).table("company_feed"))


# ---- dimensions -----------------------------------------------------------


def dim_company(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct (symbol, name) pairs of the live quotes."""
    run = Run(spark, landing)
    return run.write("dim_company", dimensions.dim_company(live_quotes(run)))


def dim_market(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct market session labels of the live quotes with a hashed key."""
    run = Run(spark, landing)
    return run.write("dim_market", dimensions.dim_market(live_quotes(run)))


# ---- daily reports --------------------------------------------------------


def daily_market_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per trade date of the live quotes: stocks, volume, turnover, return, gainers, losers."""
    run = Run(spark, landing)
    return run.write("daily_market_summary", daily_reports.daily_market_summary(live_quotes(run)))


def top_turnover(spark: SparkSession, landing: str) -> DataFrame:
    """The ten live rows with the highest traded amount on the latest trade date."""
    return daily_reports.top_turnover(live_quotes(Run(spark, landing)))


def top_volume(spark: SparkSession, landing: str) -> DataFrame:
    """The ten live rows with the highest volume on the latest trade date."""
    return daily_reports.top_volume(live_quotes(Run(spark, landing)))


def most_volatile(spark: SparkSession, landing: str) -> DataFrame:
    """The ten live rows with the widest range against the previous close."""
    return daily_reports.most_volatile(live_quotes(Run(spark, landing)))


def top_movers(spark: SparkSession, landing: str) -> DataFrame:
    """The ten biggest gainers and losers of the latest trade date."""
    return daily_reports.top_movers(live_quotes(Run(spark, landing)))


def untraded_companies(spark: SparkSession, landing: str) -> DataFrame:
    """Clean companies whose symbol is not among the live quotes (SQL NOT IN)."""
    run = Run(spark, landing)
    return companies.untraded_companies(company_rows(run), live_quotes(run))


def repeated_company_symbols(spark: SparkSession, landing: str) -> DataFrame:
    """Symbols and names occurring in more than one raw company row."""
    run = Run(spark, landing)
    return companies.repeated_company_symbols(run.table("company_feed"))


# ---- historical reports ---------------------------------------------------


def historical_market_summary(spark: SparkSession, landing: str) -> DataFrame:
    """One-row summary of the whole quote history."""
    return historical_reports.historical_market_summary(quote_history(Run(spark, landing)))


def historical_top_turnover(spark: SparkSession, landing: str) -> DataFrame:
    """The ten (symbol, name) pairs with the highest total traded amount."""
    return historical_reports.historical_top_turnover(quote_history(Run(spark, landing)))


def historical_top_volume(spark: SparkSession, landing: str) -> DataFrame:
    """The ten (symbol, name) pairs with the highest total volume."""
    return historical_reports.historical_top_volume(quote_history(Run(spark, landing)))


def historical_volatility(spark: SparkSession, landing: str) -> DataFrame:
    """The ten (symbol, name) pairs with the highest annualised volatility."""
    return historical_reports.historical_volatility(quote_history(Run(spark, landing)))


def historical_movers(spark: SparkSession, landing: str) -> DataFrame:
    """The hundred best and hundred worst (symbol, name) pairs by average daily change."""
    return historical_reports.historical_movers(quote_history(Run(spark, landing)))


def historical_range_volatility(spark: SparkSession, landing: str) -> DataFrame:
    """The ten (symbol, name) pairs with the highest average range against the previous close."""
    return historical_reports.historical_range_volatility(quote_history(Run(spark, landing)))


def symbol_name_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Symbols quoted under more than one company name over the history."""
    from stockyard.plans.market_analytics import symbol_name_conflicts as conflicts

    return conflicts(quote_history(Run(spark, landing)))


def quality_checks(spark: SparkSession, landing: str) -> DataFrame:
    """The fifteen declared checks after building the company, quote and share history models."""
    from stockyard.plans.quality_checks import quality_checks as checks

    run = Run(spark, landing)
    comp = run.write("clean_companies", company_rows(run))
    live = run.write("clean_quotes", live_quotes(run))
    hist = _first_run_and_replay(run, "share_history", with_calendar(quote_history(run)), "as_of_date")
    return checks(comp, live, hist)
