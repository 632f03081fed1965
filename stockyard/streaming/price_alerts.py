"""Alerts on stocks whose price moved far or that stopped trading, raised while the quote log comes in.

Every batch first joins the stored history, which decides what a snapshot is, and then carries each
stock's state over the snapshots that are new: its base price and its last snapshot. A stock is quiet once
another stock's snapshot is more than ``QUIET`` later than its own last one, so no quote of its own is needed.

The latest poll can still grow. Its alerts are worked out from the state before it with each batch and kept
apart until the next poll begins. State and alerts of a batch are written under its id, so a batch that is
run again after a stop replaces its own output, and how the log is cut into batches changes no alert.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators.dedup import keep_first
from stockyard.schemas import RAW_QUOTE
from stockyard.session import settled, stream_source
from stockyard.sinks.tables import LOAD_COL, append_load, load_id
from stockyard.streaming.open_group import keep_open, read_history
from stockyard.streaming.quote_history import apply_quote_batch

QUIET = _dt.timedelta(days=7)
#: A price has moved once it differs from the base price by this share of it, one part in so many.
MOVED = 10
ALERTS = ["stock_symbol", "alert", "raised_at", "base_price", "price"]
#: Prices are whole numbers of 1/10000 inside the fold, so that comparisons are exact.
_UNIT = 10_000
_ALERTS = "array<struct<alert: string, at: timestamp_ntz, base: long, price: long>>"


def _followed(state: Column, quotes: Column) -> Column:
    """State of one stock, with its new alerts, after its snapshots ``quotes``, in order, follow ``state``."""

    def step(old: Column, quote: Column) -> Column:
        base, price = old["base"], quote["price"]
        silent = (quote["at"] > old["at"] + F.lit(QUIET)) & ~old["told"]
        moved = F.abs(price - base).cast("decimal(20,0)") * MOVED >= base
        raised = F.array(
            F.when(silent, F.struct(F.lit("quiet").alias("alert"), (old["at"] + F.lit(QUIET)).alias("at"), base.alias("base"), old["price"].alias("price"))),
            F.when(moved, F.struct(F.lit("move").alias("alert"), quote["at"].alias("at"), base.alias("base"), price.alias("price"))),
        )
        return F.struct(
            quote["at"].alias("at"),
            F.when(base.isNull() | moved, price).otherwise(base).alias("base"),
            price.alias("price"),
            F.lit(False).alias("told"),
            F.when(silent | moved, F.concat(old["alerts"], F.array_compact(raised))).otherwise(old["alerts"]).alias("alerts"),
        )

    first = F.struct(*[state[c].alias(c) for c in ("at", "base", "price")], F.coalesce(state["told"], F.lit(False)).alias("told"), F.array().cast(_ALERTS).alias("alerts"))
    return F.aggregate(quotes, first, step)


def follow(state: DataFrame | None, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(alerts, new state) once ``quotes`` follow ``state``. A group holds one stock's new snapshots."""
    known = quotes.where(F.col("stock_symbol").isNotNull() & F.col("as_of_date").isNotNull())
    one = keep_first(known, ["stock_symbol", "as_of_date"], [F.col("stock_date_key").asc()])
    price = (F.col("closing_price") * _UNIT).cast("long").alias("price")
    rows = one.select("stock_symbol", F.col("as_of_date").alias("at"), F.lit(None).cast("long").alias("base"), price, F.lit(False).alias("told"), F.lit(False).alias("stored"))
    if state is not None:
        rows = rows.unionByName(state.withColumn("stored", F.lit(True)))
    before = F.max(F.when(F.col("stored"), F.struct("at", "base", "price", "told")))
    new = F.sort_array(F.collect_list(F.when(~F.col("stored"), F.struct("at", "price"))))
    stock = rows.groupBy("stock_symbol").agg(before.alias("before"), new.alias("new"))
    folded = settled(stock.select("stock_symbol", _followed(F.col("before"), F.col("new")).alias("now")).select("stock_symbol", "now.*"))
    stocks = folded.drop("alerts")
    end = F.col("at") + F.lit(QUIET)
    silent = (end < stocks.select(F.max("at")).scalar()) & ~F.col("told")
    quiet = stocks.where(silent).select("stock_symbol", F.lit("quiet").alias("alert"), end.alias("at"), "base", "price")
    alerts = folded.select("stock_symbol", F.inline("alerts")).unionByName(quiet)
    prices = [(F.col(c) / F.lit(_UNIT).cast("decimal(5,0)")).cast("decimal(18,4)").alias(name) for c, name in (("base", "base_price"), ("price", "price"))]
    return alerts.select("stock_symbol", "alert", F.col("at").alias("raised_at"), *prices), stocks.withColumn("told", F.col("told") | silent)


def apply_alert_batch(batch: DataFrame, epoch: int, history: str, target: str) -> None:
    """Add one micro-batch of raw quote rows to the history and raise its alerts at ``target``."""
    spark, load = batch.sparkSession, load_id(epoch)
    apply_quote_batch(batch, epoch, history)
    complete, latest = (spark.read.parquet(f"{path}/{LOAD_COL}={load}") for path in (history, f"{history}_open"))
    state = spark.read.parquet(f"{target}_state/{LOAD_COL}={load_id(epoch - 1)}") if epoch else None
    alerts, after = follow(state, complete)
    append_load(alerts, target, load)
    append_load(after, f"{target}_state", load)
    keep_open(latest, follow(after, latest)[0], target, epoch)


def start_alert_stream(spark: SparkSession, source: str, history: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream from the raw quote log ``source`` over all files that have landed."""
    folder, only = stream_source(spark, source)
    options = {"maxFilesPerTrigger": files_per_batch, "pathGlobFilter": only}
    reader = spark.readStream.schema(RAW_QUOTE).options(**{k: v for k, v in options.items() if v})
    writer = reader.parquet(folder).writeStream.foreachBatch(lambda rows, epoch: apply_alert_batch(rows, epoch, history, target))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return read_history(spark, target)
