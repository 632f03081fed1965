"""What one job run shares: the session, the landing folder, its run folder and timestamp."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stockyard.session import fresh_dir, run_timestamp
from stockyard.sinks.tables import replace_table
from stockyard.sources.tables import read_table

log = logging.getLogger("stockyard")

# Layer folder of each model, as the warehouse lays them out.
LAYERS = {
    "stage_companies": "staging",
    "stage_quotes": "staging",
    "stage_holdings": "staging",
    "clean_companies": "intermediate",
    "clean_quotes": "intermediate",
    "share_history": "intermediate",
    "broker_positions": "intermediate",
    "dim_company": "gold_dim",
    "dim_date": "gold_dim",
    "dim_market": "gold_dim",
    "dim_price_band": "gold_dim",
    "stock_history": "gold_fct",
    "broker_sentiment": "gold_fct",
    "broker_sentiment_history": "gold_fct",
    "daily_market_summary": "daily_fct",
    "top_turnover": "daily_fct",
    "top_volume": "daily_fct",
    "most_volatile": "daily_fct",
    "top_movers": "daily_fct",
    "untraded_companies": "daily_fct",
    "historical_market_summary": "historical_fct",
    "historical_top_turnover": "historical_fct",
    "historical_top_volume": "historical_fct",
    "historical_volatility": "historical_fct",
    "historical_movers": "historical_fct",
}


class Run:
    """One job run over a landing folder of raw tables.

    Tables go to ``warehouse`` and stay there for later runs; without one, the
    run gets a fresh folder.  ``given`` replaces landed tables by name.
    """

    def __init__(
        self, spark: SparkSession, landing: str, warehouse: str | None = None, given: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.landing = landing
        self.ts = run_timestamp()
        self.folder = warehouse or fresh_dir(spark, "run")
        self.given = given or {}

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_table(self.spark, self.landing, name)

    def path(self, name: str) -> str:
        layer = LAYERS.get(name, "side")
        return f"{self.folder}/{layer}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Rebuild model ``name`` in its layer and return it read back."""
        return replace_table(df, self.path(name))

    def report(self, name: str, checks: DataFrame) -> DataFrame:
        """Log failed checks of a model; returns the checks."""
        for row in checks.where("failures > 0").collect():
            log.warning("%s: %s on %s failed for %s rows", name, row.check_name, row.column_name, row.failures)
        return checks
