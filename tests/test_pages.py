"""Stored HTML pages parsed in Spark, checked against Python's html.parser."""

from __future__ import annotations

import os
import re
from collections import Counter
from decimal import Decimal
from html.parser import HTMLParser

import pandas as pd
import pytest

from stockyard.jobs import ingest
from stockyard.sources import pages

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


class _Rows(HTMLParser):
    """Collects each <tr> as (text of its first <th> or None, texts of its <td> cells)."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self._cell, self._kind, self._row = [], None, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._row = {"th": [], "td": []}
        elif tag in ("th", "td") and self._row is not None:
            self._kind, self._cell = tag, []

    def handle_endtag(self, tag):
        if tag in ("th", "td") and self._cell is not None and self._row is not None:
            self._row[tag].append("".join(self._cell).strip())
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.rows.append((self._row["th"][0] if self._row["th"] else None, self._row["td"]))
            self._row = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def _columns(html):
    parser = _Rows()
    parser.feed(html)
    cols = {}
    for header, cells in parser.rows:
        if header is not None:
            cols.pop(header, None)
            cols[header] = cells
    return cols


def _uneven(cols):
    return len({len(v) for v in cols.values()}) > 1


def _side(cols, kind):
    brokers, qty = cols.get("Broker"), cols.get("Quantity")
    n = max(len(brokers or []), len(qty or []))
    out = []
    for i in range(n):
        b = brokers[i] if brokers and i < len(brokers) else None
        q = qty[i] if qty and i < len(qty) else None
        out.append((b, Decimal(q).quantize(Decimal("0.0001")) if q is not None and PLAIN.match(q) else None, kind))
    return out


def expected(sf_dir):
    frame = pd.read_parquet(os.path.join(sf_dir, "broker_pages.parquet"))
    rows, rejects = Counter(), set()
    for p in frame.itertuples(index=False):
        buy, sell = _columns(p.buyer_html), _columns(p.seller_html)
        if _uneven(buy) or _uneven(sell):
            rejects.add((p.page_id, "buyer" if _uneven(buy) else "seller"))
            continue
        for b, q, kind in _side(buy, "Buy") + _side(sell, "Sell"):
            rows[(b, q, kind, p.symbol, p.period_range.strip(), pd.Timestamp(p.scraped_at).to_pydatetime())] += 1
    return rows, rejects


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_broker_pages_match_html_parser(spark, request, which):
    sf = request.getfixturevalue(which)
    want_rows, want_rejects = expected(sf)
    got_rows = Counter(tuple(r) for r in ingest.ingest_broker_pages(spark, sf).collect())
    got_rejects = {(r.page_id, r.side) for r in ingest.broker_page_rejects(spark, sf).collect()}
    assert got_rejects == want_rejects
    assert got_rows == want_rows


def test_repeated_header_keeps_last_row_and_rows_without_th_are_ignored(spark):
    # Made-up pages for the test.
    buyer = (
        "<table><tr><td>no header</td></tr>"
        "<tr><th>Broker</th><td>1</td><td>2</td></tr>"
        "<tr><th> Quantity </th><td>1,200</td><td><b>-35</b></td></tr>"
        "<tr><th>Broker</th><td>7</td><td>8</td></tr></table>"
    )
    frame = spark.createDataFrame(
        [(1, "ABC", " 1W ", "2026-01-05 10:00:00", buyer, "")],
        "page_id long, symbol string, period_range string, scraped_at string, buyer_html string, seller_html string",
    )
    got = [tuple(r) for r in pages.holdings_from_pages(frame).collect()]
    assert [(b, q, t, s, p) for b, q, t, s, p, _ in got] == [
        ("7", None, "Buy", "ABC", "1W"),
        ("8", Decimal("-35.0000"), "Buy", "ABC", "1W"),
    ]
