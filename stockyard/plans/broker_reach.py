"""How many different brokers traded a stock in any period.

Counts of single dates cannot be added up, since a broker comes back on many dates. Stored instead is, per
stock and date, who bought and who sold; every period is answered from that.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A broker's last active month by what it did in the stock: anything, bought, sold, both.
_SIDES = ["seen", "buyers", "sellers", "both_sides"]


def daily_brokers(positions: DataFrame) -> DataFrame:
    """(symbol, scraped_date, broker_id, bought, sold): the stored summary, one row per broker and date."""
    known = positions.where(F.col("broker_id").isNotNull() & F.col("scraped_date").isNotNull())
    return known.groupBy("symbol", "scraped_date", "broker_id").agg(F.max(F.col("buy_qty") > 0).alias("bought"), F.max(F.col("sell_qty") > 0).alias("sold"))


def brokers_between(summary: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(symbol, buyers, sellers, both_sides) of the dates from ``first`` to ``last``."""
    within = summary.where(F.col("scraped_date").between(first, last))
    brokers = within.groupBy("symbol", "broker_id").agg(F.max("bought").alias("bought"), F.max("sold").alias("sold"))
    return brokers.groupBy("symbol").agg(F.count_if("bought").alias("buyers"), F.count_if("sold").alias("sellers"), F.count_if(F.col("bought") & F.col("sold")).alias("both_sides"))


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def brokers_by_months(summary: DataFrame) -> DataFrame:
    """(symbol, from_month, to_month, buyers, sellers, both_sides) of every period of whole months.

    For a given last month, a broker counts in every period that reaches back to the last month it was active
    in. So each broker is looked at once per last month, not once per period, and the counts add up backwards.
    """
    month = _month(F.col("scraped_date"))
    monthly = summary.groupBy("symbol", "broker_id", month.alias("month")).agg(F.max("bought").alias("bought"), F.max("sold").alias("sold"))
    bounds = summary.agg(F.min(month).alias("low"), F.max(month).alias("high"))
    ordered = Window.partitionBy("symbol", "broker_id").orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    bought, sold = (F.max(F.when(F.col(c), F.col("month"))).over(so_far) for c in ("bought", "sold"))
    # Between two active months of a broker nothing changes, so its row holds for all last months up to the next.
    until = F.coalesce(F.lead("month").over(ordered) - 1, bounds.select("high").scalar())
    active = monthly.select("symbol", "month", until.alias("until"), bought.alias("buyers"), sold.alias("sellers"))
    both = F.when(F.col("buyers").isNotNull() & F.col("sellers").isNotNull(), F.least("buyers", "sellers"))
    lasts = active.select("symbol", F.explode(F.sequence("month", "until")).alias("to"), F.col("month").alias("seen"), "buyers", "sellers", both.alias("both_sides"))
    sides = F.explode(F.array(*[F.struct(F.col(s).alias("last"), *[F.lit(int(s == t)).alias(t) for t in _SIDES]) for s in _SIDES])).alias("side")
    counts = lasts.select("symbol", "to", sides).where("side.last is not null").groupBy("symbol", "to", F.col("side.last").alias("last")).agg(*[F.sum(f"side.{t}").alias(t) for t in _SIDES])
    later = Window.partitionBy("symbol", "to").orderBy(F.desc("last"))
    earlier = F.coalesce(F.lead("last").over(later) + 1, bounds.select("low").scalar())
    summed = counts.select("symbol", "to", earlier.alias("since"), "last", *[F.sum(t).over(later).alias(t) for t in _SIDES[1:]])
    periods = summed.select("symbol", F.explode(F.sequence("since", "last")).alias("from"), "to", *_SIDES[1:])
    return periods.select("symbol", _first_day(F.col("from")).alias("from_month"), _first_day(F.col("to")).alias("to_month"), *_SIDES[1:])
