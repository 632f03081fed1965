"""CSV holding extracts stored as text: parsed in Spark, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from stockyard.schemas import HOLDING_COLUMNS
from stockyard.sources import extracts

# Made-up extracts for the test: a renamed-header file, a rerun of the same
# file name, quoted commas, doubled quotes, short, long and blank lines.
FILES = [
    (
        1,
        "2026-01-05",
        "holdings_2026-01-05.csv",
        "Broker, Quantity ,Type,Symbol, Period Range,scraped_at\r\n"
        '17,100,Buy,ABC,1W,2026-01-05 10:00:00\r\n'
        '"18,5",-40.5,Sell,"A ""Q"" C",1M,2026-01-05 10:00:00\r\n'
        "\r\n"
        "19,,Buy,XYZ\r\n"
        "20,7,Buy,XYZ,1W,2026-01-05 10:00:00,extra\r\n",
    ),
    (2, "2026-01-06", "holdings_2026-01-06.csv", "broker,quantity,type,symbol,period_range,scraped_at\n"),
    (
        3,
        "2026-01-07",
        "holdings_2026-01-07.csv",
        "symbol,broker,type,quantity\n"
        "DEF,21,Sell,abc\n"
        "GHI,22,Buy, 12 \n",
    ),
    (0, "2026-01-05", "holdings_2026-01-05.csv", "broker,quantity,type,symbol,period_range,scraped_at\n1,2,Buy,OLD,1D,x\n"),
]


def _frame(spark):
    return spark.createDataFrame(FILES, "extract_id long, run_date string, file_name string, csv_text string").withColumn(
        "run_date", F.to_date("run_date")
    )


def _number(text):
    if text is None:
        return None
    try:
        return Decimal(text.strip()).quantize(Decimal("0.0001"))
    except InvalidOperation:
        return None


def _latest(files):
    best = {}
    for f in files:
        if f[2] not in best or f[0] > best[f[2]][0]:
            best[f[2]] = f
    return best.values()


def _records(text):
    lines = [ln for ln in text.replace("\r\n", "\n").split("\n")]
    header = next(csv.reader([lines[0]]))
    rows = [next(csv.reader([ln])) for ln in lines[1:] if ln != ""]
    return header, rows


def expected_by_name(files):
    out = []
    for _, _, _, text in _latest(files):
        header, rows = _records(text)
        names = ["_".join(h.strip().lower().split()) for h in header]
        for fields in rows:
            if len(fields) > len(names):
                continue
            fields = fields + [None] * (len(names) - len(fields))
            row = []
            for c in HOLDING_COLUMNS:
                if c not in names:
                    row.append(None if c == "quantity" else "")
                    continue
                v = fields[names.index(c)]
                v = None if v == "" else v
                row.append(_number(v) if c == "quantity" else v)
            out.append(tuple(row))
    return out


def expected_by_position(files):
    out = []
    for _, _, _, text in _latest(files):
        _, rows = _records(text)
        for fields in rows:
            if len(fields) > len(HOLDING_COLUMNS):
                continue
            fields = fields + [None] * (len(HOLDING_COLUMNS) - len(fields))
            cells = [None if v == "" else v for v in fields]
            cells[1] = _number(cells[1])
            out.append(tuple(cells))
    return out


def _key(row):
    return tuple(repr(v) for v in row)


def test_by_name_matches_csv_module(spark):
    got = [tuple(r) for r in extracts.read_holdings_by_name(extracts.latest_extracts(_frame(spark))).collect()]
    assert sorted(got, key=_key) == sorted(expected_by_name(FILES), key=_key)


def test_by_position_matches_csv_module(spark):
    got = [tuple(r) for r in extracts.read_holdings_by_position(extracts.latest_extracts(_frame(spark))).collect()]
    assert sorted(got, key=_key) == sorted(expected_by_position(FILES), key=_key)


def test_rerun_replaces_earlier_extract(spark):
    rows = extracts.read_holdings_by_name(extracts.latest_extracts(_frame(spark)))
    assert rows.where("symbol = 'OLD'").count() == 0


def test_quoted_comma_and_doubled_quote(spark):
    rows = extracts.read_holdings_by_name(extracts.latest_extracts(_frame(spark)))
    got = rows.where("broker = '18,5'").select("symbol", "quantity").first()
    assert got.symbol == 'A "Q" C'
    assert got.quantity == Decimal("-40.5000")


def test_csv_files_round_trip(spark, tmp_path):
    from stockyard.sinks.exports import write_dated_csv

    frame = _frame(spark)
    rows = extracts.read_holdings_by_name(extracts.latest_extracts(frame))
    dated = rows.withColumn("run_date", F.lit("2026-01-05").cast("date"))
    root = str(tmp_path / "extracts")
    write_dated_csv(dated, root)
    back = extracts.read_holdings_csv(spark, root)
    # Blank cells read back as NULL, so an empty text written out returns as NULL.
    want = [tuple(None if v == "" else v for v in r) for r in rows.collect()]
    assert sorted((tuple(r) for r in back.collect()), key=_key) == sorted(want, key=_key)
    lenient = extracts.read_holdings_csv_lenient(spark, root)
    assert lenient.count() == rows.count()


def test_absent_csv_folder_loads_nothing(spark, tmp_path):
    assert extracts.read_holdings_csv(spark, str(tmp_path / "missing")).count() == 0
