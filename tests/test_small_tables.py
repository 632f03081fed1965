"""Companies, numbering, NOT IN and calendar values on small tables, with results written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.functions.dates import iso_week, month_name_padded, week_start, weekday_label
from stockyard.operators.dedup import dense_ids
from stockyard.operators.joins import not_in
from stockyard.plans.companies import clean_companies, untraded_companies
from stockyard.plans.dimensions import dim_date

COMPANIES = "company_id long, company_name string, stock_symbol string, sector_id int, sector_name string"
NOW = dt.datetime(2026, 7, 1)


@pytest.mark.parametrize(
    "listed,kept",
    [([], ["A", "B", None]), (["B"], ["A"]), (["B", "B", "C"], ["A"]), (["B", None], []), ([None], [])],
)
def test_not_in_follows_three_valued_logic(spark, listed, kept):
    rows = spark.createDataFrame([("A",), ("B",), (None,)], "s string")
    other = spark.createDataFrame([(x,) for x in listed], "t string")
    assert sorted((r.s for r in not_in(rows, "s", other, "t").collect()), key=str) == sorted(kept, key=str)


def test_ids_have_no_gaps_whatever_the_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n")).where("n % 3 = 0").repartition(5)
    found = sorted((r["no"], r.n) for r in dense_ids(rows, [F.col("n").desc()], "no").collect())
    assert found == list(enumerate(range(999, -1, -3), 1))
    assert dense_ids(rows.where("false"), [F.col("n")], "no").count() == 0


def test_one_row_stays_for_each_company_id(spark):
    rows = [
        (5, "B Limited", "X", 1, "s"),
        (5, None, "Y", 2, "s"),
        (2, "a", "K", 1, "s"),
        (2, "b", "Z", 1, "s"),
        (2, "b", "L", 9, "s"),
        (2, "b", None, 1, "s"),
        (None, "n1", "Q", 1, "s"),
        (None, "n2", None, 1, "s"),
    ]
    clean = clean_companies(spark.createDataFrame(rows, COMPANIES), NOW)
    assert sorted(tuple(r)[:4] for r in clean.collect()) == [(1, "b", "L", 9), (2, None, "Y", 2), (3, "n2", None, 1)]
    live = spark.createDataFrame([("Y",), ("Q",)], "stock_symbol string")
    assert [r.stock_symbol for r in untraded_companies(clean, live).collect()] == ["L"]
    assert untraded_companies(clean, live.where("false")).count() == 3


def test_calendar_values_at_the_ends_of_years_and_weeks(spark):
    days = {
        dt.date(2024, 12, 30): (1, "Monday", "December ", dt.date(2024, 12, 30)),
        dt.date(2026, 3, 7): (10, "Weekend/Holiday", "March    ", dt.date(2026, 3, 2)),
        dt.date(2026, 9, 30): (40, "Wednesday", "September", dt.date(2026, 9, 28)),
        dt.date(2027, 1, 3): (53, "Sunday", "January  ", dt.date(2026, 12, 28)),
    }
    rows = spark.createDataFrame([(d,) for d in days], "d date")
    found = rows.select("d", iso_week("d"), weekday_label("d"), month_name_padded("d"), week_start("d")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == days
    calendar = sorted(map(tuple, dim_date(spark, dt.date(2026, 12, 31), dt.date(2027, 1, 3)).collect()))
    assert len(calendar) == 4
    assert calendar[0] == (20261231, dt.date(2026, 12, 31), 2026, 4, 12, "December ", 4, "Thursday ", False)
    assert calendar[-1] == (20270103, dt.date(2027, 1, 3), 2027, 1, 1, "January  ", 7, "Sunday   ", True)
