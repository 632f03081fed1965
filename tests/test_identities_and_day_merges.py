"""Company identities, the history stored by snapshot day, stored positions and the build from landed responses."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockyard.jobs import analytics, ingest, models, nightly, streams
from stockyard.jobs.context import Run
from stockyard.plans import broker_analytics
from stockyard.plans.companies import company_identities
from stockyard.plans.market_analytics import stock_market_beta
from stockyard.sinks.day_merges import day_folders, read_days

FEED = "company_id long, stock_symbol string, company_name string"


def _joined_by_hand(rows):
    """Groups of rows that share an id or a symbol, merged until none do."""
    groups = []
    for row in rows:
        names = {("id", row[0]), ("symbol", row[1])} - {("id", None), ("symbol", None)}
        if not names:
            continue
        touching = [g for g in groups if g[0] & names]
        groups = [g for g in groups if not g[0] & names]
        groups.append((names.union(*(g[0] for g in touching)), [row, *(r for g in touching for r in g[1])]))
    found = set()
    for _, members in groups:
        ids, symbols, names = (tuple(sorted({r[i] for r in members} - {None})) for i in range(3))
        found.add((ids[0] if ids else None, symbols[0] if symbols else None, ids, symbols, names, len(members)))
    return found


def test_companies_are_joined_through_chains(spark):
    # Made-up companies: a long chain of shared ids and symbols, loose entries and random ones.
    rng = random.Random(3)
    rows = [(i // 2, f"S{(i + 1) // 2}", "Chain") for i in range(60)]
    rows += [(None, None, "Nobody"), (None, "Solo", None), (1000, None, "x"), (1000, None, "x"), (1001, "", "y"), (1002, "", "z")]
    rows += [(rng.choice([None, *range(2000, 2040)]), rng.choice([None, *(f"R{i}" for i in range(40))]), rng.choice("ab")) for _ in range(45)]
    got = company_identities(spark.createDataFrame(rows, FEED)).collect()
    assert {(r[0], r[1], tuple(r[2]), tuple(r[3]), tuple(r[4]), r[5]) for r in got} == _joined_by_hand(rows)
    assert len(got) == len(_joined_by_hand(rows))


def test_an_empty_company_list_has_no_companies(spark):
    assert company_identities(spark.createDataFrame([], FEED)).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_by_day_equals_the_plain_merge(spark, request, which):
    folder = request.getfixturevalue(which)
    plain = streams.merge_stock_history(spark, folder).drop("loaded_at")
    by_day = streams.merge_stock_history_partitioned(spark, folder)
    same = by_day.select(plain.columns)
    assert same.count() == plain.count() and same.exceptAll(plain).isEmpty()
    polls = Run(spark, folder).table("quote_feed")
    seen = polls.groupBy(F.expr("to_date(nullif(as_of_date, ''))")).agg(F.max("fetched_at").cast("timestamp_ntz"))
    assert {tuple(r) for r in by_day.select("snapshot_day", "day_merged_to").distinct().collect()} == {tuple(r) for r in seen.collect()}


def test_a_merge_rewrites_only_its_days_and_can_be_repeated(spark, sf_small):
    run = Run(spark, sf_small)
    polls, target = run.table("quote_feed"), run.path("by_day")
    times = [r[0] for r in polls.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    streams.merge_polls(run, polls.where(F.col("fetched_at") < times[-1]), target)
    before, _ = day_folders(spark, target)
    last = polls.where(F.col("fetched_at") == times[-1])
    streams.merge_polls(run, last, target)
    after, _ = day_folders(spark, target)
    days = {r[0] for r in last.select(F.substring("as_of_date", 1, 10)).distinct().collect()}
    assert {d for d in after if after[d] != before.get(d)} == days and len(days) < len(after)
    rows = sorted(map(str, read_days(spark, target).collect()))
    for again in (times[-1], times[0]):
        streams.merge_polls(run, polls.where(F.col("fetched_at") == again), target)
        assert sorted(map(str, read_days(spark, target).collect())) == rows


def test_reports_read_stored_positions(spark, sf_small):
    stored = models.broker_positions_history(spark, sf_small)
    fresh = models.broker_positions_backfill(spark, sf_small)
    assert stored.count() == fresh.count() and stored.select(fresh.columns).exceptAll(fresh).isEmpty()
    for name in ("broker_net_streaks", "broker_market_share"):
        report, direct = getattr(broker_analytics, name)(stored), getattr(analytics, name)(spark, sf_small)
        assert sorted(map(str, report.collect())) == sorted(map(str, direct.collect()))


def test_a_stock_that_moves_as_the_market_has_beta_one(spark):
    rows = [(s, f"2026-01-0{d}", x) for d, x in enumerate((1.5, -0.5, 0.25), start=1) for s in ("A", "B")] + [("C", "2026-01-09", 3.0)]
    snapshots = spark.createDataFrame(rows, "stock_symbol string, trade_date string, x double").select(
        "stock_symbol", F.to_date("trade_date").alias("trade_date"), F.col("x").cast("decimal(18,4)").alias("percent_change")
    )
    assert {tuple(r) for r in stock_market_beta(snapshots).collect()} == {("A", 3, 1.0, 0.0, 1.0), ("B", 3, 1.0, 0.0, 1.0), ("C", 1, None, None, None)}


def test_build_from_landed_responses_counts_each_table(spark, sf_small):
    counts = {(r.layer, r.table_name): r.rows for r in nightly.build_from_landed_responses(spark, sf_small).collect()}
    assert len(counts) == 30
    assert counts["raw", "company_feed"] == ingest.ingest_company_payloads(spark, sf_small).count()
    assert counts["raw", "quote_feed"] == ingest.ingest_quote_payloads(spark, sf_small).count()
    assert counts["raw", "broker_holdings"] == ingest.ingest_broker_pages(spark, sf_small).count()
    assert counts["rejected", "quarantine_bad_quotes"] == ingest.quarantine_bad_quotes(spark, sf_small).count()
    assert counts["rejected", "broker_page_rejects"] == ingest.broker_page_rejects(spark, sf_small).count()
    assert counts["model", "stage_companies"] == counts["raw", "company_feed"]
    assert counts["model", "stock_history"] == counts["model", "clean_quotes"] <= counts["model", "stage_quotes"]
