"""Stored histories: stopped writes, compaction under readers, versions as of any poll, and alerts from the stream."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockyard.jobs import histories, streams
from stockyard.jobs.context import Run
from stockyard.plans.replay import latest_fetch_per_key, typed_with_fetch
from stockyard.sinks import compaction, tables
from stockyard.sinks.compaction import compact_loads, reading
from stockyard.sinks.quote_versions import merge_versions, read_as_of, read_versions
from stockyard.sinks.tables import append_load, append_newer, next_load, read_loads
from stockyard.storage import names_in
from stockyard.streaming import price_alerts
from stockyard.streaming.price_alerts import read_alerts, start_alert_stream
from stockyard.streaming.quote_history import read_quote_history


def _numbers(spark, *n):
    return spark.createDataFrame([(x, str(x)) for x in n], "n int, s string")


def _held(df):
    return sorted(r.n for r in df.collect())


def test_a_stopped_load_neither_counts_nor_blocks(spark, tmp_path):
    target = str(tmp_path / "history")
    # What a stopped write leaves: a folder without rows, or with some files but no end mark.
    (tmp_path / "history" / "load=L000000001").mkdir(parents=True)
    assert read_loads(spark, target) is None
    assert _held(append_newer(_numbers(spark, 1, 5), target, "n", next_load(spark, target))) == [1, 5]
    append_load(_numbers(spark, 9), target, "L000000002")
    (tmp_path / "history" / "load=L000000002" / "_SUCCESS").unlink()
    assert _held(read_loads(spark, target)) == [1, 5] and next_load(spark, target) == "L000000002"
    assert _held(append_newer(_numbers(spark, 4, 6), target, "n", next_load(spark, target))) == [1, 5, 6]


def test_compaction_keeps_rows_readers_and_marks(spark, tmp_path):
    target, order = str(tmp_path / "history"), [F.col("n")]
    for batch in ((1, 2), (2, 3), (4,)):
        append_newer(_numbers(spark, *batch), target, "n", next_load(spark, target))
    with reading(spark, target) as before:
        assert compact_loads(spark, target, order) == []
        assert names_in(spark, target, "load=*") and _held(before) == [1, 2, 3, 4]
        assert _held(read_loads(spark, target)) == [1, 2, 3, 4]
    compact_loads(spark, target, order)
    assert names_in(spark, target, "load=*") == [] and len(names_in(spark, f"{target}_merged")) == 1
    assert _held(append_newer(_numbers(spark, 3, 4, 7), target, "n", next_load(spark, target))) == [1, 2, 3, 4, 7]
    compact_loads(spark, target, order)
    assert _held(read_loads(spark, target)) == [1, 2, 3, 4, 7]
    merged = names_in(spark, f"{target}_merged")
    compact_loads(spark, target, order)
    assert names_in(spark, f"{target}_merged") == merged and len(merged) == 1


@pytest.mark.parametrize("step", ["made", "publish", "remove_unread"])
def test_a_compaction_stopped_at_any_step_loses_nothing(spark, tmp_path, monkeypatch, step):
    target = str(tmp_path / "history")
    for n in (1, 2, 3):
        append_newer(_numbers(spark, n), target, "n", next_load(spark, target))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(compaction, step, stop)
        with pytest.raises(InterruptedError):
            compact_loads(spark, target, [F.col("n")])
    assert _held(read_loads(spark, target)) == [1, 2, 3]
    compact_loads(spark, target, [F.col("n")])
    assert _held(read_loads(spark, target)) == [1, 2, 3]
    assert len(names_in(spark, f"{target}_merged")) == 1 and names_in(spark, target, "load=*") == []


def test_folders_of_other_processes_are_reported_and_left(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "history")
    for n in (1, 2):
        append_load(_numbers(spark, n), target, tables.load_id(n))
    monkeypatch.setattr("stockyard.storage._made", set())
    left = compact_loads(spark, target, [F.col("n")])
    assert left == [f"{target}/load=L00000000{n}" for n in (1, 2)] and len(names_in(spark, target, "load=*")) == 2
    assert _held(read_loads(spark, target)) == [1, 2]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_compacted_history_is_the_replayed_one(spark, request, which):
    folder = request.getfixturevalue(which)
    want, got = streams.daily_build_replay(spark, folder).drop("loaded_at"), histories.quote_history_compaction(spark, folder)
    assert got.count() == want.count() and got.drop("loaded_at").exceptAll(want).isEmpty()


def test_versions_as_of_every_poll_equal_a_merge_up_to_it(spark, odd_dir):
    run = Run(spark, odd_dir)
    polls, target = run.table("quote_feed"), run.path("versions")
    times = [r[0] for r in polls.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    cuts = [times[0], times[len(times) // 3], times[-2], times[-1]]
    before = None
    for cut in cuts:
        part = polls.where(F.col("fetched_at") <= cut)
        merge_versions(part if before is None else part.where(F.col("fetched_at") > before), target)
        before = cut
    stored = sorted(map(str, read_versions(spark, target).collect()))
    assert stored == sorted(map(str, histories.quote_history_as_of(spark, odd_dir).select(read_versions(spark, target).columns).collect()))
    merge_versions(polls.where(F.col("fetched_at") == cuts[1]), target)
    merge_versions(polls.where(F.col("fetched_at") == cuts[-1]), target)
    assert sorted(map(str, read_versions(spark, target).collect())) == stored
    for time in (*cuts, times[len(times) // 2]):
        want = typed_with_fetch(latest_fetch_per_key(polls.where(F.col("fetched_at") <= time)), run.ts).drop("fetched_at", "loaded_at")
        got = read_as_of(spark, target, time).select(want.columns)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_a_value_changed_and_changed_back_makes_three_versions(spark, sf_small, tmp_path):
    polls = Run(spark, sf_small).table("quote_feed")
    one = polls.where("stock_symbol is not null and closing_price != ''").limit(1)
    times = [dt.datetime(2026, 7, d) for d in (1, 2, 3, 4)]
    changed = [one.withColumns({"fetched_at": F.lit(t).cast(polls.schema["fetched_at"].dataType), "closing_price": F.lit(p)}) for t, p in zip(times, ("5", "6", "6.0", "5"), strict=True)]
    target = str(tmp_path / "versions")
    for rows in changed:
        merge_versions(rows, target)
    found = sorted((r.valid_from, r.closing_price, r.valid_to) for r in read_versions(spark, target).collect())
    assert found == [(times[0], Decimal(5), times[1]), (times[1], Decimal(6), times[3]), (times[3], Decimal(5), None)]


def _alerts(history):
    """Alerts worked out snapshot by snapshot."""
    rows = {}
    for r in sorted(history, key=lambda r: r.stock_date_key, reverse=True):
        if r.stock_symbol is not None and r.as_of_date is not None:
            rows[r.stock_symbol, r.as_of_date] = r.closing_price
    week, end, found = dt.timedelta(days=7), max(at for _, at in rows), set()
    for symbol, group in itertools.groupby(sorted(rows), key=lambda k: k[0]):
        times, base = [at for _, at in group], None
        for at, following in zip(times, [*times[1:], end], strict=True):
            price = rows[symbol, at]
            if price is not None and base is not None and abs(price - base) >= base / 10:
                found.add((symbol, "move", at, base, price))
                base = price
            base = price if base is None else base
            if following - at > week:
                found.add((symbol, "quiet", at + week, base, price))
    return found


def test_alerts_do_not_depend_on_batches_or_stops(spark, odd_dir, tmp_path):
    feed = Run(spark, odd_dir).table("quote_feed")
    days = [r[0] for r in feed.select(F.to_date("fetched_at")).distinct().orderBy(F.to_date("fetched_at")).collect()]
    log, *paths = (str(tmp_path / p) for p in ("log", "history", "alerts", "checkpoint"))
    for start, stop in itertools.pairwise([days[0], days[len(days) // 2], dt.date(2100, 1, 1)]):
        # Each half of the log lands as two files that share one poll; the stream stops after each half.
        part = feed.where((F.to_date("fetched_at") >= start) & (F.to_date("fetched_at") < stop))
        polls = [r[0] for r in part.select("fetched_at").distinct().orderBy("fetched_at").collect()]
        shared = polls[len(polls) // 2]
        first = (F.col("fetched_at") < shared) | ((F.col("fetched_at") == shared) & (F.crc32("stock_symbol") % 2 == 0))
        for rows in (part.where(first), part.where(~F.coalesce(first, F.lit(False)))):
            rows.coalesce(1).write.mode("append").parquet(log)
        start_alert_stream(spark, log, *paths, files_per_batch=1).awaitTermination()
    alerts = [tuple(r) for r in read_alerts(spark, paths[1]).collect()]
    assert len(alerts) == len(set(alerts))
    assert set(alerts) == _alerts(read_quote_history(spark, paths[0]).collect())
    assert set(alerts) == {tuple(r) for r in histories.price_alerts_stream(spark, odd_dir).collect()}


def test_alerts_start_no_python_per_stock(spark, monkeypatch):
    monkeypatch.setattr(price_alerts, "settled", lambda df: df)
    rows = [("A", "k1", dt.datetime(2026, 1, 4, 15), 100), ("A", "k2", dt.datetime(2026, 1, 5, 15), 110), ("B", "k3", dt.datetime(2026, 1, 20, 15), 5)]
    quotes = spark.createDataFrame(rows, "stock_symbol string, stock_date_key string, as_of_date timestamp_ntz, price int").withColumn("closing_price", F.col("price").cast("decimal(18,4)"))
    alerts, state = price_alerts.follow(None, quotes)
    assert "InPandas" not in alerts._jdf.queryExecution().executedPlan().toString()
    assert {(r.stock_symbol, r.alert, r.raised_at.day, r.base_price, r.price) for r in alerts.collect()} == {("A", "move", 5, 100, 110), ("A", "quiet", 12, 110, 110)}
    assert {(r.stock_symbol, r.base, r.told) for r in state.collect()} == {("A", 1_100_000, True), ("B", 50_000, False)}
