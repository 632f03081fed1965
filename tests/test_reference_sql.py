"""Every job with a SQL statement of its result matches that SQL run in DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from stockyard.jobs import analytics, histories, ingest, models, reference_sql
from tests.frames import assert_matches_sql

CASES = [
    ("dim_company", models.dim_company, reference_sql.DIM_COMPANY_SQL),
    ("dim_market", models.dim_market, reference_sql.DIM_MARKET_SQL),
    ("stage_companies", models.stage_companies, reference_sql.STAGE_COMPANIES_SQL),
    ("repeated_company_symbols", models.repeated_company_symbols, reference_sql.REPEATED_COMPANY_SYMBOLS_SQL),
    ("symbol_name_conflicts", models.symbol_name_conflicts, reference_sql.SYMBOL_NAME_CONFLICTS_SQL),
    ("daily_closing_snapshots", analytics.daily_closing_snapshots, reference_sql.DAILY_CLOSING_SNAPSHOTS_SQL),
    ("weekly_ohlcv", analytics.weekly_ohlcv, reference_sql.WEEKLY_OHLCV_SQL),
    ("sector_daily_summary", analytics.sector_daily_summary, reference_sql.SECTOR_DAILY_SUMMARY_SQL),
    ("price_band_distribution", analytics.price_band_distribution, reference_sql.PRICE_BAND_DISTRIBUTION_SQL),
    ("market_breadth_line", analytics.market_breadth_line, reference_sql.MARKET_BREADTH_LINE_SQL),
    ("kpi_market_summary_daily", analytics.kpi_market_summary_daily, reference_sql.KPI_MARKET_SUMMARY_DAILY_SQL),
    ("kpi_company_momentum", analytics.kpi_company_momentum, reference_sql.KPI_COMPANY_MOMENTUM_SQL),
    ("kpi_volatility_metrics", analytics.kpi_volatility_metrics, reference_sql.KPI_VOLATILITY_METRICS_SQL),
    ("kpi_liquidity_metrics", analytics.kpi_liquidity_metrics, reference_sql.KPI_LIQUIDITY_METRICS_SQL),
    ("kpi_top_gainers_losers", analytics.kpi_top_gainers_losers, reference_sql.KPI_TOP_GAINERS_LOSERS_SQL),
    ("kpi_top_turnover", analytics.kpi_top_turnover, reference_sql.KPI_TOP_TURNOVER_SQL),
    ("kpi_weekly_movers", analytics.kpi_weekly_movers, reference_sql.KPI_WEEKLY_MOVERS_SQL),
    ("kpi_monthly_movers", analytics.kpi_monthly_movers, reference_sql.KPI_MONTHLY_MOVERS_SQL),
    ("daily_market_summary", models.daily_market_summary, reference_sql.DAILY_MARKET_SUMMARY_SQL),
    ("top_turnover", models.top_turnover, reference_sql.TOP_TURNOVER_SQL),
    ("top_volume", models.top_volume, reference_sql.TOP_VOLUME_SQL),
    ("most_volatile", models.most_volatile, reference_sql.MOST_VOLATILE_SQL),
    ("top_movers", models.top_movers, reference_sql.TOP_MOVERS_SQL),
    ("historical_market_summary", models.historical_market_summary, reference_sql.HISTORICAL_MARKET_SUMMARY_SQL),
    ("historical_top_turnover", models.historical_top_turnover, reference_sql.HISTORICAL_TOP_TURNOVER_SQL),
    ("historical_top_volume", models.historical_top_volume, reference_sql.HISTORICAL_TOP_VOLUME_SQL),
    ("historical_volatility", models.historical_volatility, reference_sql.HISTORICAL_VOLATILITY_SQL),
    ("historical_movers", models.historical_movers, reference_sql.HISTORICAL_MOVERS_SQL),
    ("historical_range_volatility", models.historical_range_volatility, reference_sql.HISTORICAL_RANGE_VOLATILITY_SQL),
    ("stage_holdings", models.stage_holdings, reference_sql.STAGE_HOLDINGS_SQL),
    ("broker_positions", models.broker_positions, reference_sql.BROKER_POSITIONS_SQL),
    ("broker_positions_backfill", models.broker_positions_backfill, reference_sql.BROKER_POSITIONS_BACKFILL_SQL),
    ("broker_sentiment", models.broker_sentiment, reference_sql.BROKER_SENTIMENT_SQL),
    ("broker_leaderboard", analytics.broker_leaderboard, reference_sql.BROKER_LEADERBOARD_SQL),
    ("broker_market_share", analytics.broker_market_share, reference_sql.BROKER_MARKET_SHARE_SQL),
    ("broker_net_streaks", analytics.broker_net_streaks, reference_sql.BROKER_NET_STREAKS_SQL),
    ("sentiment_forward_returns", analytics.sentiment_forward_returns, reference_sql.SENTIMENT_FORWARD_RETURNS_SQL),
    ("holdings_load_ledger", ingest.holdings_load_ledger, reference_sql.HOLDINGS_LOAD_LEDGER_SQL),
    ("write_holding_extract_files", ingest.write_holding_extract_files, reference_sql.WRITE_HOLDING_EXTRACT_FILES_SQL),
    ("holdings_avro_roundtrip", ingest.holdings_avro_roundtrip, reference_sql.HOLDINGS_AVRO_ROUNDTRIP_SQL),
    ("append_holdings_lake", ingest.append_holdings_lake, reference_sql.APPEND_HOLDINGS_LAKE_SQL),
    ("export_quotes_by_day", ingest.export_quotes_by_day, reference_sql.EXPORT_QUOTES_BY_DAY_SQL),
    ("ingest_symbol_pages", ingest.ingest_symbol_pages, reference_sql.INGEST_SYMBOL_PAGES_SQL),
    ("stock_market_beta", analytics.stock_market_beta, reference_sql.STOCK_MARKET_BETA_SQL),
    ("sector_indices", analytics.sector_indices, reference_sql.SECTOR_INDICES_SQL),
    ("new_listing_returns", analytics.new_listing_returns, reference_sql.NEW_LISTING_RETURNS_SQL),
    ("brokers_buying_together", analytics.brokers_buying_together, reference_sql.BROKERS_BUYING_TOGETHER_SQL),
    ("quote_revisions", models.quote_revisions, reference_sql.QUOTE_REVISIONS_SQL),
    ("export_quotes_by_day_counts", ingest.export_quotes_by_day_counts, reference_sql.EXPORT_QUOTES_BY_DAY_COUNTS_SQL),
    ("adjusted_price_history", analytics.adjusted_price_history, reference_sql.ADJUSTED_PRICE_HISTORY_SQL),
    ("distinct_brokers_any_period", analytics.distinct_brokers_any_period, reference_sql.DISTINCT_BROKERS_ANY_PERIOD_SQL),
    ("stocks_on_the_frontier", analytics.stocks_on_the_frontier, reference_sql.STOCKS_ON_THE_FRONTIER_SQL),
    ("company_name_matches", analytics.company_name_matches, reference_sql.COMPANY_NAME_MATCHES_SQL),
    ("missed_scrapes", analytics.missed_scrapes, reference_sql.MISSED_SCRAPES_SQL),
    (
        "refresh_indicators_after_corrections",
        histories.refresh_indicators_after_corrections,
        reference_sql.REFRESH_INDICATORS_AFTER_CORRECTIONS_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_medium, name, job, sql):
    assert_matches_sql(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
