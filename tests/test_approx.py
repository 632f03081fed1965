"""Approximate aggregates within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from stockyard.jobs import analytics, reference_sql
from tests.frames import duck_rows


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_turnover_percentiles_within_rank_error(spark, request, which):
    sf = request.getfixturevalue(which)
    names, snaps = duck_rows(sf, reference_sql.DAILY_CLOSING_SNAPSHOTS_SQL)
    snaps = pd.DataFrame(snaps, columns=names)
    # Indicators read only the snapshots with a symbol and a trade date.
    snaps = snaps[snaps["stock_symbol"].notna() & snaps["trade_date"].notna() & snaps["amount"].notna()]
    amounts = {d: sorted(g["amount"]) for d, g in snaps.groupby("trade_date")}
    got = {r.trade_date: r for r in analytics.approx_turnover_percentiles(spark, sf).collect()}
    assert set(got) == set(amounts)
    for day, values in amounts.items():
        n = len(values)
        row = got[day]
        assert row.n_rows == n
        slack = math.ceil(0.01 * n)
        for p, v in ((0.5, row.p50_amount), (0.9, row.p90_amount), (0.99, row.p99_amount)):
            target = math.ceil(p * n)
            first, last = bisect_left(values, v) + 1, bisect_right(values, v)
            assert first <= last, f"{v} is not an amount of {day}"
            assert first - slack <= target <= last + slack, (day, p, v)
        assert row.p50_amount <= row.p90_amount <= row.p99_amount


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_broker_reach_within_five_percent(spark, request, which):
    sf = request.getfixturevalue(which)
    raw = pd.read_parquet(os.path.join(sf, "broker_holdings.parquet"))
    raw = raw[raw["broker"].notna() & raw["symbol"].notna()]
    exact = raw.groupby("broker")["symbol"].nunique().to_dict()
    got = {r.broker: r.approx_symbols for r in analytics.approx_broker_reach(spark, sf).collect()}
    assert set(got) == set(exact)
    for broker, n in exact.items():
        if n <= 100:
            assert got[broker] == n, broker
        else:
            assert abs(got[broker] - n) <= 0.05 * n, broker
