"""Regimes, broker groups, price paths, name matches and the frontier against exhaustive search on small made-up input."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.operators.set_similarity import similar_sets
from stockyard.plans import frontier, price_paths
from stockyard.plans.broker_groups import broker_groups
from stockyard.plans.companies import company_name_matches
from stockyard.plans.regimes import cheapest_split, return_regimes


def _split_cost(returns, starts):
    ends = [*starts[1:], len(returns)]
    parts = sum((b - a) * math.log(max(sum(r * r for r in returns[a:b]) / (b - a), 0.0001)) for a, b in zip(starts, ends, strict=True))
    return parts + 2 * (len(starts) - 1) * math.log(len(returns))


@pytest.mark.parametrize("scales", [(1, 1, 1), (1, 9, 1), (0, 4, 0), (5, 0.1, 5)])
def test_regimes_are_the_cheapest_split(scales):
    rng = random.Random(str(scales))
    returns = [round(rng.gauss(0, s), 4) for s in scales for _ in range(13)]
    splits = [(0, *cut) for k in range(3) for cut in itertools.combinations(range(10, 30), k) if all(b - a >= 10 for a, b in itertools.pairwise((0, *cut, 39)))]
    best = min(splits, key=lambda s: (round(_split_cost(returns, s), 8), len(s), s))
    whole = np.array([round(r * 10_000) for r in returns])
    assert tuple(cheapest_split(whole)) == best == tuple(cheapest_split(-whole))


def test_regime_rows(spark):
    rows = [("A", d, 0.0 if d < 15 else 3.0) for d in range(30)] + [("B", 1, 2.0), ("B", 2, None)]
    frame = spark.createDataFrame(rows, "stock_symbol string, d int, x double").select("stock_symbol", F.date_add(F.lit("2026-01-01").cast("date"), F.col("d")).alias("trade_date"), F.col("x").cast("decimal(18,4)").alias("percent_change"))
    got = sorted((r.stock_symbol, r.regime, r.first_date.day, r.last_date.day, r.trading_days, r.volatility_pct) for r in return_regimes(frame).collect())
    assert got == [("A", 1, 1, 15, 15, 0.01), ("A", 2, 16, 30, 15, 3.0), ("B", 1, 2, 2, 1, 2.0)]


def _groups_by_hand(links):
    """Merge the best pair of groups, all pairs tried each time."""
    total, groups = sum(links.values()), [{b} for b in sorted({x for pair in links for x in pair})]
    weight = {b: sum(w for pair, w in links.items() if b in pair) for g in groups for b in g}

    def gain(a, b):
        between = sum(w for (x, y), w in links.items() if (x in a and y in b) or (x in b and y in a))
        return 2 * total * between - sum(weight[x] for x in a) * sum(weight[x] for x in b)

    while True:
        ranked = sorted((-gain(a, b), *sorted((min(a), min(b)))) for a, b in itertools.combinations(groups, 2))
        if not ranked or ranked[0][0] >= 0:
            return {b: min(g) for g in groups for b in g}
        one, other = (next(g for g in groups if min(g) == name) for name in ranked[0][1:])
        groups = [g for g in groups if g not in (one, other)] + [one | other]


def test_planted_broker_groups_are_found(spark):
    # Made-up brokers: two close groups with few links between them, a pair apart and equal weights.
    rng = random.Random(4)
    names = ["1", "10", "2", "21", "3", "30", "4", "5"]
    links = {pair: rng.choice([8, 9]) if (pair[0] in names[:4]) == (pair[1] in names[:4]) else rng.choice([1, 2]) for pair in itertools.combinations(names, 2)}
    links |= {("7", "8"): 1}
    for factor in (1, 2):
        pairs = spark.createDataFrame([(a, b, w * factor) for (a, b), w in links.items()], "broker_a string, broker_b string, bought_together long")
        got = {r.broker_id: r for r in broker_groups(pairs).collect()}
        want = _groups_by_hand(links)
        assert {b: r.group_id for b, r in got.items()} == want and len(set(want.values())) == 3
        for b, r in got.items():
            own = [w * factor for pair, w in links.items() if b in pair]
            inside = [w * factor for (x, y), w in links.items() if b in (x, y) and want[x] == want[y]]
            assert (r.group_size, r.link_weight, r.group_link_weight) == (list(want.values()).count(want[b]), sum(own), sum(inside))


def _distance(a, b, reach):
    cost = {(-1, -1): 0.0}
    for i, j in itertools.product(range(len(a)), repeat=2):
        if abs(i - j) <= reach:
            before = min(cost.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
            cost[i, j] = (a[i] - b[j]) ** 2 + before
    return math.sqrt(cost[len(a) - 1, len(b) - 1])


@pytest.mark.parametrize("block", [256, 6])
def test_nearest_paths_equal_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(price_paths, "BLOCK", block)
    rng = np.random.default_rng(3)
    prices = {f"S{i}": np.round(np.exp(np.cumsum(rng.normal(0, 0.03, 25))) * 100 * (i + 1), 2) for i in range(14)}
    prices |= {"TWIN": prices["S3"] * 2, "FLAT": np.full(25, 7.0)}
    rows = [(s, d, float(p) if (d + len(s)) % 9 else None) for s, own in prices.items() for d, p in enumerate(own)]
    frame = spark.createDataFrame(rows, "stock_symbol string, d int, x double").select("stock_symbol", F.date_add(F.lit("2026-01-01").cast("date"), F.col("d")).alias("trade_date"), F.col("x").cast("decimal(18,4)").alias("closing_price"))
    paths = {}
    for s in prices:
        own = [x for name, _, x in rows if name == s]
        first = next(x for x in own if x is not None)
        filled = list(itertools.accumulate(own, lambda last, x: last if x is None else x, initial=first))[1:]
        if min(filled) < max(filled):
            paths[s] = (np.array(filled) - np.mean(filled)) / np.std(filled)
    got = {}
    for r in price_paths.similar_price_paths(frame).orderBy("stock_symbol", "rank").collect():
        got.setdefault(r.stock_symbol, []).append((round(r.distance, 6), r.similar_symbol))
    assert got == {s: sorted((round(_distance(paths[s], paths[o], 5), 6), o) for o in paths if o != s)[:5] for s in paths}


def test_bounds_leave_out_far_paths_and_no_near_one():
    rng = np.random.default_rng(8)
    paths = np.cumsum(rng.normal(size=(160, 60)), axis=1)
    paths = (paths - paths.mean(axis=1, keepdims=True)) / paths.std(axis=1, keepdims=True)
    a, b = paths[:80], paths[80:]
    i, j = (x.ravel() for x in np.indices((80, 80)))
    distances = price_paths.warped(a[i], b[j], 5)
    most = np.full(80, np.quantile(distances, 0.02))
    kept = set(zip(*price_paths._within(a, b, most, most, 5, False), strict=True))
    assert {(x, y) for x, y, d in zip(i, j, distances, strict=True) if d <= most[0]} <= kept
    assert len(kept) < len(i) / 5


def test_similar_sets_equal_comparing_all(spark):
    rng = random.Random(9)
    sets = {tuple(sorted(rng.sample("abcdefghijkl", rng.randint(1, 11)))) for _ in range(150)}
    got = similar_sets(spark.createDataFrame([(list(s),) for s in sets], "own array<string>"), "own", Decimal("0.8")).collect()
    want = {(a, b) for a in sets for b in sets if a < b and 10 * len({*a} & {*b}) >= 8 * len({*a} | {*b})}
    assert {(tuple(r.a), tuple(r.b)) for r in got} == want and len(got) == len(want)


def test_company_names_are_matched_whatever_their_spelling(spark):
    rows = [(1, "Nati Hydropower Ltd.", "N"), (2, "KATI  Hydropower Limited", "N"), (3, "ltd", "N"), (4, None, None), (5, "Ab", "X"), (6, "ab.", None), (6, "ab.", None), (None, "Ab", "X"), (1, "Something else", "Q")]
    got = company_name_matches(spark.createDataFrame(rows, "company_id long, company_name string, stock_symbol string")).collect()
    assert {tuple(r) for r in got} == {(1, 2, 12 / 14, True), (5, 6, 1.0, False)}


def test_frontier_keeps_equal_stocks_and_those_beaten_by_none(spark):
    rng = random.Random(6)
    stocks = {f"S{i}": (rng.randint(-3, 3), rng.randint(1, 4), rng.randint(0, 5)) for i in range(40)}
    # Two days a stock: changes mean - spread and mean + spread.
    rows = [(s, mean + sign * spread, size) for s, (mean, spread, size) in stocks.items() for sign in (-1, 1)] + [("ONE", 99, 99)]
    frame = spark.createDataFrame(rows, "stock_symbol string, x int, amount int").select("stock_symbol", F.col("x").cast("decimal(18,4)").alias("percent_change"), F.col("amount").cast("decimal(22,4)").alias("amount"))
    want = {s for s, (m, v, z) in stocks.items() if not any(o != (m, v, z) and o[0] >= m and o[1] <= v and o[2] >= z for o in stocks.values())}
    assert {r.stock_symbol for r in frontier.stocks_on_the_frontier(frame).collect()} == want
