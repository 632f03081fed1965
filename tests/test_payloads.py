"""Stored API responses flattened in Spark, checked against Python's json module."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockyard.jobs import ingest
from stockyard.sources import payloads
from stockyard.schemas import COMPANY_JSON_FIELDS, QUOTE_JSON_FIELDS, RAW_QUOTE_COLUMNS


def _load(body):
    try:
        return json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def _dig(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def _canon(v):
    """Numbers, and text that reads as a number, compare by value; other text exactly."""
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        return ("num", Decimal(v).normalize())
    try:
        return ("num", Decimal(v).normalize())
    except ArithmeticError:
        return v


def expected_quotes(sf_dir):
    pages = pd.read_parquet(os.path.join(sf_dir, "quote_payloads.parquet"))
    rows = []
    for p in pages.itertuples(index=False):
        stocks = _dig(_load(p.body), "result", "stocks")
        if not isinstance(stocks, list):
            continue
        for e in stocks:
            e = e if isinstance(e, dict) else {}
            fields = [_canon(e.get(QUOTE_JSON_FIELDS[c])) for c in RAW_QUOTE_COLUMNS]
            rows.append((*fields, p.fetched_at.to_pydatetime()))
    return rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quote_payload_rows_match_json_module(spark, request, which):
    sf = request.getfixturevalue(which)
    got = Counter(
        tuple(_canon(v) for v in r[:-1]) + (r[-1],) for r in ingest.ingest_quote_payloads(spark, sf).collect()
    )
    assert got == Counter(expected_quotes(sf))


def test_quote_fields_keep_exact_text(spark):
    # Made-up payloads for the test: strings that look numeric, a number, null, a missing key, bad JSON.
    body = json.dumps(
        {
            "result": {
                "stocks": [
                    {"stockSymbol": "AAA", "closingPrice": "5036.0", "amount": "1,234.50", "ltv": "N/A", "volume": 120},
                    {"stockSymbol": "BBB", "closingPrice": 12.5, "amount": None},
                ]
            }
        }
    )
    frame = spark.createDataFrame(
        [(1, body, "2026-01-05 15:00:00"), (2, "{not json", "2026-01-05 15:00:00"), (3, '{"result": {}}', "2026-01-05 15:00:00")],
        "payload_id long, body string, fetched_at string",
    ).selectExpr("payload_id", "body", "cast(fetched_at as timestamp) as fetched_at")
    rows = {r.stock_symbol: r for r in payloads.parse_quotes(frame).collect()}
    assert set(rows) == {"AAA", "BBB"}
    assert (rows["AAA"].closing_price, rows["AAA"].amount, rows["AAA"].ltv) == ("5036.0", "1,234.50", "N/A")
    assert Decimal(rows["AAA"].volume) == 120
    assert Decimal(rows["BBB"].closing_price) == Decimal("12.5")
    assert rows["BBB"].amount is None and rows["BBB"].company_name is None
    assert sorted(r[0] for r in payloads.invalid_payloads(frame, "$.result.stocks").collect()) == [2, 3]


def test_company_payloads_latest_fetch(spark, sf_small):
    pages = pd.read_parquet(os.path.join(sf_small, "company_payloads.parquet"))
    latest = pages[pages["fetched_at"] == pages["fetched_at"].max()]
    expected = Counter()
    for p in latest.itertuples(index=False):
        items = _dig(_load(p.body), "result")
        if not isinstance(items, list):
            continue
        for e in items:
            e = e if isinstance(e, dict) else {}
            expected[tuple(e.get(COMPANY_JSON_FIELDS[c]) for c in ["company_id", "company_name", "stock_symbol", "sector_id", "sector_name"])] += 1
    got = Counter(tuple(r) for r in ingest.ingest_company_payloads(spark, sf_small).collect())
    assert got == expected


def test_numbers_with_exponents_become_decimal_text(spark):
    body = '{"result": {"stocks": [{"stockSymbol": "AAAAA", "volume": 1.5e7, "maxPrice": 2.5E-2, "minPrice": "1.5E7", "amount": 100}]}}'
    payload = spark.createDataFrame([(1, body)], "payload_id long, body string").withColumn("fetched_at", F.lit("2026-01-04").cast("timestamp_ntz"))
    row = payloads.parse_quotes(payload).first()
    assert (row.volume, row.max_price, row.min_price, row.amount) == ("15000000", "0.025", "1.5E7", "100")
