"""The warehouse by name: every stored model as ``schema.table`` in the session's catalog.

A name is a view of the folders that hold the model's complete rows. It is replaced in one step once a
build is through, so queries see the old rows until then. With a lasting catalog the names are there in
later sessions; with any other, ``name_tables`` gives them again from the warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.jobs.context import LAYERS, Run
from stockyard.jobs.nightly import build_and_count
from stockyard.sinks.tables import version_folder, version_folders, version_of

RAW_TABLES = ["company_feed", "quote_feed", "broker_holdings"]


def _name(spark: SparkSession, schema: str, table: str, folders: list[str], home: str) -> None:
    # Ticks end a quoted path, so those inside it are doubled.
    parts = ["select * from parquet.`{}`".format(folder.replace("`", "``")) for folder in folders]
    spark.sql("create schema if not exists {} location '{}'".format(schema, home.replace("'", "\\'")))
    spark.sql(f"create or replace view {schema}.{table} as {' union all '.join(parts)}")


def name_tables(run: Run) -> list[tuple[str, str]]:
    """Give every landed table and every model stored in the run's warehouse its name; returns (schema, table)."""
    spark, found = run.spark, []
    for table in RAW_TABLES:
        found.append(("raw", table, [f"{run.landing.rstrip('/')}/{table}.parquet"]))
    for model, layer in LAYERS.items():
        folder = version_folder(spark, run.path(model))
        # Histories are stored load by load.
        folders = [folder] if folder else version_folders(spark, run.path(model), version_of(spark, run.path(model)))
        if folders:
            found.append((layer, model, folders))
    for schema, table, folders in found:
        _name(spark, schema, table, folders, f"{run.folder}/{schema}")
    return [(schema, table) for schema, table, _ in found]


def warehouse_by_name(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Build and check all models, name them, and list each table's columns and rows as found by name."""
    run = Run(spark, landing, warehouse)
    build_and_count(run)
    rows = []
    for schema, table in name_tables(run):
        stored = spark.table(f"{schema}.{table}")
        rows.append((schema, table, sorted(stored.columns), stored.count()))
    return spark.createDataFrame(rows, "schema_name string, table_name string, column_names array<string>, rows bigint")
