"""Broker sentiment history kept up to date from raw holdings read as a file stream.

Holdings land grouped by scrape date, in ascending order.  Sentiment is worked
out from all rows of a date, however many batches they arrive in:
``open_group`` keeps the latest date apart until the next one begins.  Dates
not later than the complete ones stored are left out.  The batch id names each
load folder, so a re-run batch rewrites only its own rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.plans.brokers import broker_positions, broker_sentiment, stage_holdings
from stockyard.schemas import RAW_HOLDING, SENTIMENT_COLUMNS
from stockyard.session import stream_source
from stockyard.sinks.tables import append_load, load_id, read_loads
from stockyard.streaming.open_group import keep_open, with_open_rows


def apply_holdings_batch(batch: DataFrame, epoch: int, target: str, run_ts: _dt.datetime | None = None) -> None:
    """Add one micro-batch of raw holdings to the sentiment history at ``target``."""
    stored = read_loads(batch.sparkSession, target, exclude=load_id(epoch))
    stamp = run_ts or _dt.datetime.now().replace(microsecond=0)
    # Read again for each use: cached, a large batch would take the memory that its sorts need.
    landed = with_open_rows(batch, target, epoch)
    day = F.to_date(F.col("scraped_at").try_cast("timestamp_ntz"))
    latest = F.date_from_unix_date(F.lit(landed.select(F.unix_date(F.max(day))).first()[0]).cast("int"))
    rows = broker_sentiment(broker_positions(stage_holdings(landed), latest_only=False))
    if stored is not None:
        mark = stored.select(F.max("scraped_date")).scalar()
        rows = rows.where(mark.isNull() | (F.col("scraped_date") > mark))
    rows = rows.select(*SENTIMENT_COLUMNS, F.lit(stamp).cast("timestamp").alias("loaded_at"))
    append_load(rows.where(F.col("scraped_date") < latest), target, load_id(epoch))
    keep_open(landed.where(day == latest), rows.where(F.col("scraped_date") == latest), target, epoch)


def start_sentiment_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream from the raw holdings folder ``source`` into the sentiment history ``target``."""
    reader = spark.readStream.schema(RAW_HOLDING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source, only = stream_source(spark, source)
    if only:
        reader = reader.option("pathGlobFilter", only)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, e: apply_holdings_batch(df, e, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
