"""Named models, rebuilds and database loads that are stopped half way."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stockyard.jobs.context import LAYERS, Run
from stockyard.jobs.named_tables import RAW_TABLES, name_tables, warehouse_by_name
from stockyard.session import fresh_dir
from stockyard.sinks.tables import read_version


def test_models_are_found_by_name_in_other_sessions(spark, sf_small):
    folder = fresh_dir(spark, "warehouse")
    listed = {(r.schema_name, r.table_name): r for r in warehouse_by_name(spark, sf_small, folder).collect()}
    assert set(listed) == {("raw", t) for t in RAW_TABLES} | {(layer, model) for model, layer in LAYERS.items()}
    assert all(r.column_names == sorted(r.column_names) for r in listed.values())
    later = spark.newSession()
    both = later.sql("select count(*) from gold_fct.stock_history h join intermediate.clean_quotes q using (stock_date_key)")
    assert both.first()[0] == listed["gold_fct", "stock_history"].rows == listed["intermediate", "clean_quotes"].rows
    # Where the catalog does not last, the folder is enough to name the tables again.
    spark.sql("drop view gold_dim.dim_market")
    name_tables(Run(spark, sf_small, folder))
    assert spark.table("gold_dim.dim_market").count() == listed["gold_dim", "dim_market"].rows


def test_a_stopped_rebuild_leaves_the_old_rows(spark, sf_small):
    run = Run(spark, sf_small)
    assert run.write("dim_market", spark.range(3)).count() == 3
    name_tables(run)
    with pytest.raises(Exception, match="stopped"):
        run.write("dim_market", spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id")))
    assert read_version(spark, run.path("dim_market")).count() == spark.table("gold_dim.dim_market").count() == 3
    run.write("dim_market", spark.range(5))
    assert spark.table("gold_dim.dim_market").count() == 3
    name_tables(run)
    assert spark.table("gold_dim.dim_market").count() == 5
