"""Jobs for the rolling indicators and the market and broker analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.context import Run
from stockyard.jobs.models import all_positions, company_rows, latest_positions, quote_history
from stockyard.plans import broker_analytics, broker_groups as groups, brokers, companies, frontier, indicators, listings, market_analytics, price_paths, quotes, regimes
from stockyard.plans.broker_reach import brokers_by_months, daily_brokers
from stockyard.sinks.tables import append_newer, load_id
from stockyard.sources.pages import parse_symbol_list


def snapshots(run: Run) -> DataFrame:
    """Daily closing snapshots with a symbol and a date, from the whole history."""
    return quotes.indicator_base(quote_history(run))


def daily_closing_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Each symbol's last snapshot per trade date."""
    return quotes.daily_closing_snapshots(quote_history(Run(spark, landing)))


def kpi_market_summary_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Companies traded, total volume and average close per trade date."""
    return indicators.kpi_market_summary_daily(snapshots(Run(spark, landing)))


def kpi_company_momentum(spark: SparkSession, landing: str) -> DataFrame:
    """Daily return and 7- and 30-calendar-day price change per symbol and day."""
    return indicators.kpi_company_momentum(snapshots(Run(spark, landing)))


def kpi_volatility_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Rolling 30-day standard deviation and mean of percent change."""
    return indicators.kpi_volatility_metrics(snapshots(Run(spark, landing)))


def kpi_liquidity_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Rolling 7- and 30-day average volume and the gap to the 30-day average."""
    return indicators.kpi_liquidity_metrics(snapshots(Run(spark, landing)))


def kpi_top_gainers_losers(spark: SparkSession, landing: str) -> DataFrame:
    """Latest-day board of every symbol with price and changes."""
    return indicators.kpi_top_gainers_losers(snapshots(Run(spark, landing)))


def kpi_top_turnover(spark: SparkSession, landing: str) -> DataFrame:
    """Latest-day turnover board of every symbol."""
    return indicators.kpi_top_turnover(snapshots(Run(spark, landing)))


def kpi_weekly_movers(spark: SparkSession, landing: str) -> DataFrame:
    """Latest-day change over seven trading days with its direction."""
    return indicators.kpi_weekly_movers(snapshots(Run(spark, landing)))


def kpi_monthly_movers(spark: SparkSession, landing: str) -> DataFrame:
    """Latest-day change over thirty trading days with its direction."""
    return indicators.kpi_monthly_movers(snapshots(Run(spark, landing)))


def weekly_ohlcv(spark: SparkSession, landing: str) -> DataFrame:
    """Weekly open, high, low, close and volume per symbol."""
    return market_analytics.weekly_ohlcv(snapshots(Run(spark, landing)))


def sector_daily_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per trade date and sector: breadth, volume, turnover and mean change."""
    run = Run(spark, landing)
    return market_analytics.sector_daily_summary(snapshots(run), company_rows(run))


def price_band_distribution(spark: SparkSession, landing: str) -> DataFrame:
    """Latest-day stocks and turnover per price band."""
    return market_analytics.price_band_distribution(snapshots(Run(spark, landing)))


def market_breadth_line(spark: SparkSession, landing: str) -> DataFrame:
    """Daily advancers, decliners, unchanged and the advance-decline line."""
    return market_analytics.market_breadth_line(snapshots(Run(spark, landing)))


def approx_turnover_percentiles(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of traded amount per trade date."""
    return market_analytics.approx_turnover_percentiles(snapshots(Run(spark, landing)))


def stock_market_beta(spark: SparkSession, landing: str) -> DataFrame:
    """How strongly each stock's daily change follows the market's."""
    return market_analytics.stock_market_beta(snapshots(Run(spark, landing)))


def sector_indices(spark: SparkSession, landing: str) -> DataFrame:
    """Daily index of each sector, every stock in the sector it belonged to on the day."""
    run = Run(spark, landing)
    return listings.sector_indices(snapshots(run), run.table("company_listings"))


def new_listing_returns(spark: SparkSession, landing: str) -> DataFrame:
    """How each stock listed within the history has done since its first trading day."""
    run = Run(spark, landing)
    return listings.new_listing_returns(snapshots(run), run.table("company_listings"))


def brokers_buying_together(spark: SparkSession, landing: str) -> DataFrame:
    """Pairs of brokers that keep buying the same symbols on the same dates."""
    return broker_analytics.brokers_buying_together(all_positions(Run(spark, landing)))


def broker_leaderboard(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten net-buying brokers per period on the latest scrape date."""
    return broker_analytics.broker_leaderboard(latest_positions(Run(spark, landing)))


def broker_market_share(spark: SparkSession, landing: str) -> DataFrame:
    """Each broker's share of gross quantity per scrape date."""
    return broker_analytics.broker_market_share(all_positions(Run(spark, landing)))


def broker_net_streaks(spark: SparkSession, landing: str) -> DataFrame:
    """Longest net-buying streak of each broker on each symbol."""
    return broker_analytics.broker_net_streaks(all_positions(Run(spark, landing)))


def approx_broker_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate number of distinct symbols per broker over all raw holdings."""
    run = Run(spark, landing)
    return broker_analytics.approx_broker_reach(run.table("broker_holdings"))


def sentiment_forward_returns(spark: SparkSession, landing: str) -> DataFrame:
    """Average next-day return after each sentiment status."""
    run = Run(spark, landing)
    sentiment = brokers.broker_sentiment(all_positions(run))
    return broker_analytics.sentiment_forward_returns(sentiment, snapshots(run))


def sentiment_direction_model(spark: SparkSession, landing: str) -> DataFrame:
    """Held-out accuracy of a next-day direction model on broker pressure and recent returns."""
    from stockyard.plans.direction_model import fit_and_score, labelled_examples

    run = Run(spark, landing)
    return fit_and_score(labelled_examples(all_positions(run), snapshots(run)))


def adjusted_price_history(spark: SparkSession, landing: str) -> DataFrame:
    """Closing prices comparable across bonus issues, rights issues and splits."""
    return market_analytics.adjusted_price_history(snapshots(Run(spark, landing)))


def return_regimes(spark: SparkSession, landing: str) -> DataFrame:
    """Calm and turbulent periods of each stock."""
    return regimes.return_regimes(snapshots(Run(spark, landing)))


def similar_price_paths(spark: SparkSession, landing: str) -> DataFrame:
    """The five stocks with the most similar price path for each stock."""
    return price_paths.similar_price_paths(snapshots(Run(spark, landing)))


def stocks_on_the_frontier(spark: SparkSession, landing: str) -> DataFrame:
    """Stocks that no other beats in mean return, volatility and turnover together."""
    return frontier.stocks_on_the_frontier(snapshots(Run(spark, landing)))


def company_name_matches(spark: SparkSession, landing: str) -> DataFrame:
    """Companies entered under different ids with nearly the same name."""
    return companies.company_name_matches(Run(spark, landing).table("company_feed"))


def broker_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Groups of brokers that buy the same stocks on the same dates more than chance would have it."""
    return groups.broker_groups(brokers_buying_together(spark, landing))


def missed_scrapes(spark: SparkSession, landing: str) -> DataFrame:
    """Listed symbols without holdings on a scrape date."""
    run = Run(spark, landing)
    return brokers.missed_scrapes(parse_symbol_list(run.table("symbol_pages")), run.table("broker_holdings"))


def distinct_brokers_any_period(spark: SparkSession, landing: str) -> DataFrame:
    """Different brokers that bought, sold or did both in each stock, for every period of whole months.

    The stored summary first takes all scrape dates but the latest, then that one; periods are answered from it.
    """
    run = Run(spark, landing)
    target, summary = run.path("daily_brokers"), daily_brokers(all_positions(run))
    # Every holding of a known broker is in the summary, so its latest date needs no positions.
    latest = brokers.stage_holdings(run.table("broker_holdings")).where("broker_id is not null").select(F.max("scraped_date")).scalar()
    append_newer(summary.where(F.col("scraped_date") < latest), target, "scraped_date", load_id(1))
    return brokers_by_months(append_newer(summary, target, "scraped_date", load_id(2)))
