"""Nightly build row counts, the bad-quote quarantine and the direction model."""

from __future__ import annotations

import datetime as _dt
import random
import re

import pytest
from pyspark.sql import functions as F

from stockyard.jobs import models, nightly
from stockyard.jobs.context import Run
from stockyard.plans.direction_model import FEATURES, fit_and_score
from stockyard.plans.landing import split_bad_quotes
from stockyard.schemas import QUOTE_TEXT_COLUMNS, QUOTE_TYPES
from stockyard.sources import payloads


def test_nightly_build_counts_match_the_single_models(spark, sf_small):
    report = {r.model: r.rows for r in nightly.nightly_build(spark, sf_small).collect()}
    assert list(report) == nightly.MODEL_ORDER
    same_as_alone = [
        "stage_companies", "clean_companies", "stage_quotes", "clean_quotes", "stage_holdings",
        "broker_positions", "broker_sentiment", "dim_company", "dim_market", "daily_market_summary",
        "top_turnover", "top_volume", "most_volatile", "top_movers", "untraded_companies",
    ]
    for name in same_as_alone:
        assert report[name] == getattr(models, name)(spark, sf_small).count(), name
    assert report["share_history"] == report["stock_history"] == report["clean_quotes"]
    assert report["broker_sentiment_history"] == report["broker_sentiment"]
    assert report["dim_date"] == (_dt.date(2030, 12, 31) - _dt.date(2020, 1, 1)).days + 1
    assert report["dim_price_band"] == 5
    assert report["historical_market_summary"] == 1


_INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


def _valid(text: str, kind: str) -> bool:
    s = text.strip()
    if kind == "bigint":
        return bool(_INTEGER.match(text)) and -(2**63) <= int(s) < 2**63
    if kind.startswith("decimal"):
        precision, scale = (int(x) for x in re.findall(r"\d+", kind))
        return bool(_DECIMAL.match(text)) and len(s.lstrip("+-").split(".")[0].lstrip("0")) <= precision - scale
    fmt = "%Y-%m-%dT%H:%M:%S" if kind.startswith("timestamp") else "%Y-%m-%d"
    try:
        _dt.datetime.strptime(s, fmt)
    except ValueError:
        return False
    return len(s) == (19 if kind.startswith("timestamp") else 10)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quarantine_names_exactly_the_bad_fields(spark, request, which):
    sf = request.getfixturevalue(which)
    rows = payloads.parse_quotes(Run(spark, sf).table("quote_payloads"))
    bad, good = split_bad_quotes(rows)
    typed = [c for c in QUOTE_TEXT_COLUMNS if c in QUOTE_TYPES]
    want = []
    all_rows = rows.collect()
    for r in all_rows:
        names = [c for c in typed if r[c] not in (None, "") and not _valid(r[c], QUOTE_TYPES[c].simpleString())]
        if names:
            want.append((r.payload_id, r.stock_symbol, r.as_of_date, tuple(names)))
    got = [(r.payload_id, r.stock_symbol, r.as_of_date, tuple(r.bad_columns)) for r in bad.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert good.count() + len(got) == len(all_rows)


def test_direction_model_learns_a_planted_signal(spark):
    # Made-up examples for the test: the label is up exactly when buying pressure is above one half.
    rng = random.Random(7)
    start = _dt.date(2026, 1, 1)
    rows = []
    for d in range(40):
        for s in range(12):
            bp = rng.random()
            rows.append(
                (f"S{s}", start + _dt.timedelta(days=d), bp, rng.random(), rng.random(),
                 rng.uniform(-3, 3), rng.uniform(-8, 8), 1.0 if bp > 0.5 else 0.0)
            )
    schema = "symbol string, scraped_date date, " + ", ".join(f"{c} double" for c in FEATURES) + ", label double"
    examples = spark.createDataFrame(rows, schema)
    out = fit_and_score(examples).first()
    assert out.train_rows + out.test_rows == len(rows)
    assert out.test_rows > 0
    assert out.test_accuracy >= 0.9
    assert out.test_auc >= 0.95
