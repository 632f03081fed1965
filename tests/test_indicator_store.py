"""Stored indicators after corrections: equal to a full calculation, whatever the order of steps, and no more work than needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockyard.jobs.context import Run
from stockyard.jobs.histories import refresh_indicators_after_corrections
from stockyard.jobs.streams import merge_polls
from stockyard.schemas import QUOTE_TEXT_COLUMNS
from stockyard.sinks.day_merges import day_folders, read_days
from stockyard.sinks.indicator_store import all_indicators, read_indicators, refresh_indicators

START = dt.date(2026, 1, 1)


def _polls(spark, rows):
    """Quotes made up for the test: (symbol, day of the quote, volume, poll, day of the trade if another)."""
    full = []
    for symbol, day, volume, poll, *traded in rows:
        date = START + dt.timedelta(days=day)
        known = {
            "stock_symbol": symbol,
            "as_of_date": f"{date}T15:00:00",
            "trade_date": str(START + dt.timedelta(days=traded[0]) if traded else date),
            "volume": str(volume),
            "closing_price": "10",
            "percent_change": str(volume % 7),
        }
        full.append((*(known.get(c, "") for c in QUOTE_TEXT_COLUMNS), dt.datetime(2026, 6, 1) + dt.timedelta(days=poll)))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in QUOTE_TEXT_COLUMNS) + ", fetched_at timestamp_ntz")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_corrections_reach_thirty_days_and_no_other_rows(spark, tmp_path):
    run, history, target = Run(spark, ""), str(tmp_path / "history"), str(tmp_path / "indicators")

    def take(*rows, refresh=True):
        merge_polls(run, _polls(spark, rows), history)
        if refresh:
            refresh_indicators(spark, history, target)
            assert _rows(read_indicators(spark, target)) == _rows(all_indicators(read_days(spark, history)))

    take(*((s, day, 100 + day, 0) for s in "AB" for day in range(0, 80, 2)))
    before, folders = _rows(read_indicators(spark, target)), day_folders(spark, target)[0]
    take(("A", 20, 999, 1))
    after, rewritten = _rows(read_indicators(spark, target)), day_folders(spark, target)[0]
    reached = [START + dt.timedelta(days=d) for d in range(20, 50, 2)]
    assert [(r[0], r[1]) for r in after if r not in before] == [("A", d) for d in reached]
    assert sorted(d for d in folders if folders[d] != rewritten[d]) == [str(d) for d in reached]
    # The same poll again, then one whose refresh never ran, then a quote that moves to another trade date.
    take(("A", 20, 999, 1))
    assert _rows(read_indicators(spark, target)) == after
    take(("B", 10, 5, 2), refresh=False)
    take(("A", 78, 6, 3), ("B", 78, 6, 3))
    take(("A", 40, 7, 4, 41), ("B", 40, 7, 4, 41))
    assert START + dt.timedelta(days=40) not in {r[1] for r in _rows(read_indicators(spark, target))}
    take(("A", 40, 8, 5))


def test_polls_taken_singly_or_together_give_the_same_rows(spark, odd_dir, tmp_path):
    together = refresh_indicators_after_corrections(spark, odd_dir, singly=1)
    kept = str(tmp_path / "warehouse")
    singly = refresh_indicators_after_corrections(spark, odd_dir, kept, singly=5)
    again = refresh_indicators_after_corrections(spark, odd_dir, kept)
    key = F.struct(*together.columns)
    want = sorted(map(str, together.select(key).collect()))
    assert want and sorted(map(str, singly.select(key).collect())) == want == sorted(map(str, again.select(key).collect()))
