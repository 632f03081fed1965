"""One-pass replays and merges against literal per-day and per-poll loops in pandas."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
import pytest

from stockyard.functions.keys import NULL_KEY_PART
from stockyard.jobs import streams
from stockyard.schemas import QUOTE_TEXT_COLUMNS

OTHER = [c for c in QUOTE_TEXT_COLUMNS if c not in ("stock_symbol", "as_of_date")]


def _raw(sf_dir):
    raw = pd.read_parquet(os.path.join(sf_dir, "quote_feed.parquet"))
    raw["ts"] = pd.to_datetime(raw["as_of_date"], format="ISO8601")
    raw["qdate"] = raw["ts"].dt.date
    raw["fday"] = raw["fetched_at"].dt.date
    return raw


def _key(symbol, as_of):
    parts = [NULL_KEY_PART if v is None else v for v in (symbol, as_of)]
    return hashlib.md5("-".join(parts).encode()).hexdigest()


def _smallest_per_pair(rows):
    """clean_quotes' dedup: one row per (symbol, as_of_date) text pair, smallest other text first."""
    ordered = rows.sort_values(OTHER, na_position="last", kind="stable")
    return ordered.drop_duplicates(["stock_symbol", "as_of_date"], keep="first")


def _summary(rows):
    out = set()
    for r in rows.itertuples(index=False):
        vol = None if r.volume in (None, "") else int(r.volume)
        out.add((_key(r.stock_symbol, r.as_of_date), r.company_name, vol, r.as_of_date_string))
    return out


def _spark_summary(df):
    return {(r.stock_date_key, r.company_name, r.volume, r.as_of_date_string) for r in df.collect()}


def replay_by_loop(raw):
    stored = None
    for day in sorted(raw["fday"].unique()):
        log = raw[raw["fday"] <= day]
        staged = log[log["qdate"] == log["qdate"].max()]
        clean = _smallest_per_pair(staged)
        if stored is None or stored.empty:
            stored = clean
        else:
            mark = stored["ts"].max()
            stored = pd.concat([stored, clean[clean["ts"] > mark]])
    return stored


def merge_by_loop(raw):
    table = {}
    for poll in sorted(raw["fetched_at"].unique()):
        for r in _smallest_per_pair(raw[raw["fetched_at"] == poll]).itertuples(index=False):
            table[_key(r.stock_symbol, r.as_of_date)] = r
    return pd.DataFrame(list(table.values()))


@pytest.mark.parametrize("which", ["sf_small", "sf_medium"])
def test_daily_build_replay_equals_per_day_loop(spark, request, which):
    sf = request.getfixturevalue(which)
    got = streams.daily_build_replay(spark, sf)
    assert got.count() == got.select("stock_date_key").distinct().count()
    assert _spark_summary(got) == _summary(replay_by_loop(_raw(sf)))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_merge_stock_history_equals_per_poll_upserts(spark, request, which):
    sf = request.getfixturevalue(which)
    got = streams.merge_stock_history(spark, sf)
    assert got.count() == got.select("stock_date_key").distinct().count()
    assert _spark_summary(got) == _summary(merge_by_loop(_raw(sf)))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_after_first_run_and_replay_holds_the_backfill_once(spark, request, which):
    from stockyard.jobs import models

    sf = request.getfixturevalue(which)
    backfill = models.clean_quotes_backfill(spark, sf).drop("loaded_at")
    cols = backfill.columns
    want = sorted((tuple(r) for r in backfill.collect()), key=repr)
    for job in (models.stock_history, models.share_history):
        got = job(spark, sf).select(*cols)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want, job.__name__


def test_append_after_a_stopped_mark_write_still_uses_the_data(spark, tmp_path):
    from stockyard.sinks.tables import append_load, append_newer

    rows = spark.createDataFrame([(1, "a"), (5, "b")], "n int, s string")
    target = str(tmp_path / "hist")
    # A load whose run stopped before it recorded its mark.
    append_load(rows, target, "L000000001")
    out = append_newer(spark.createDataFrame([(4, "c"), (6, "d")], "n int, s string"), target, "n", "L000000002")
    assert sorted(r.n for r in out.collect()) == [1, 5, 6]
    again = append_newer(spark.createDataFrame([(6, "d"), (7, "e")], "n int, s string"), target, "n", "L000000003")
    assert sorted(r.n for r in again.collect()) == [1, 5, 6, 7]
