"""Stock history kept up to date from the raw quote log read as a file stream.

Each micro-batch is applied in ``foreachBatch``.  Every poll (one
``fetched_at``) is taken as a whole, however many batches it arrives in: a row
is appended when its ``as_of_date`` is strictly later than every
``as_of_date`` of earlier polls, so late re-fetches and corrections never
enter.  The log is assumed to land in fetch order; ``open_group`` keeps the
latest poll apart until the next one begins.

Exactly-once without a transactional sink: batch ``e`` writes its rows to
``<target>/load=<e>`` and the greatest ``as_of_date`` of the polls it completed
to ``<target>_marks/load=<e>``, both with overwrite.  A batch that is re-run
after a failure or restart gets the same id from the checkpoint and the same
files, so it rewrites the same folders; it only reads folders of earlier
batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions.text import blank_as_null, strict_cast
from stockyard.operators.dedup import keep_first, nulls_last_order
from stockyard.plans.quotes import QUOTE_KEY, QUOTE_TIE_COLUMNS, type_quotes
from stockyard.schemas import QUOTE_TEXT_COLUMNS, RAW_QUOTE
from stockyard.session import path_exists, stream_source
from stockyard.sinks.tables import LOAD_COL, append_load, load_id
from stockyard.streaming.open_group import keep_open, read_history, with_open_rows


def snapshot_time() -> F.Column:
    return strict_cast(blank_as_null("as_of_date"), T.TimestampNTZType(), "as_of_date")


def newer_than_earlier_polls(batch: DataFrame, marks: DataFrame | None) -> DataFrame:
    """Rows later than every earlier poll's snapshots, given the marks of completed polls.

    Polls inside the batch are ordered by ``fetched_at``; a running maximum
    over one row per poll gives each poll its threshold.
    """
    rows = batch.withColumn("__ts", snapshot_time())
    per_poll = rows.groupBy("fetched_at").agg(F.max("__ts").alias("__poll_max"))
    earlier = F.max("__poll_max").over(
        Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    )
    if marks is not None:
        earlier = F.greatest(earlier, marks.select(F.max("mark")).scalar())
    # One row per poll of the micro-batch: broadcast, so the batch is not
    # shuffled on fetched_at, which every row of a poll shares.
    thresholds = F.broadcast(per_poll.select("fetched_at", earlier.alias("__before")))
    taken = rows.join(thresholds, "fetched_at").where(F.col("__before").isNull() | (F.col("__ts") > F.col("__before")))
    return taken.drop("__ts", "__before")


def apply_quote_batch(batch: DataFrame, epoch: int, target: str, run_ts: _dt.datetime | None = None) -> None:
    """Add one micro-batch of raw quote rows to the history at ``target``."""
    spark = batch.sparkSession
    marks_path = f"{target}_marks"
    marks = None
    if path_exists(spark, marks_path):
        marks = spark.read.option("basePath", marks_path).parquet(marks_path).where(F.col(LOAD_COL) < F.lit(load_id(epoch)))
    stamp = run_ts or _dt.datetime.now().replace(microsecond=0)
    rows = with_open_rows(batch, target, epoch).persist()
    try:
        complete = F.col("fetched_at") < rows.select(F.max("fetched_at")).scalar()
        taken = newer_than_earlier_polls(rows, marks)

        def typed(part: DataFrame) -> DataFrame:
            kept = keep_first(part, ["fetched_at", *QUOTE_KEY], nulls_last_order(QUOTE_TIE_COLUMNS))
            return type_quotes(kept.select(*QUOTE_TEXT_COLUMNS), stamp)

        append_load(typed(taken.where(complete)), target, load_id(epoch))
        append_load(rows.where(complete).agg(F.max(snapshot_time()).alias("mark")), marks_path, load_id(epoch))
        keep_open(rows.where(~complete), typed(taken.where(~complete)), target, epoch)
    finally:
        rows.unpersist()


def start_quote_history_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the raw quote log folder ``source`` into the history ``target``."""
    reader = spark.readStream.schema(RAW_QUOTE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source, only = stream_source(spark, source)
    if only:
        reader = reader.option("pathGlobFilter", only)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, e: apply_quote_batch(df, e, target)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quote_history(spark: SparkSession, target: str) -> DataFrame:
    return read_history(spark, target)
