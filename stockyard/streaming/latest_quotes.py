"""A board of each symbol's most recent quote snapshot, kept from the quote log as a stream.

The board has one row per listed symbol.  Every micro-batch merges its typed
rows with the previous board version and writes version ``e + 1`` (``e`` the
batch id); a re-run batch reads the newest version below its own and rewrites
the same version, so retries and restarts neither lose nor repeat updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions.text import blank_as_null, strict_cast
from stockyard.operators.dedup import keep_first
from stockyard.plans.quotes import QUOTE_KEY, QUOTE_TIE_COLUMNS
from stockyard.schemas import QUOTE_TYPES, RAW_QUOTE
from stockyard.session import path_exists, stream_source

BOARD_COLUMNS = [
    "stock_symbol",
    "company_name",
    "as_of_date",
    "trade_date",
    "closing_price",
    "percent_change",
    "volume",
    "fetched_at",
]
TIE_PREFIX = "__tie_"
TIES = [c for c in QUOTE_TIE_COLUMNS]


def board_rows(batch: DataFrame) -> DataFrame:
    """Typed board rows of raw quote rows; rows without symbol or snapshot time are ignored."""
    typed = {
        c: strict_cast(blank_as_null(c), QUOTE_TYPES[c], c)
        for c in ("as_of_date", "trade_date", "closing_price", "percent_change", "volume")
    }
    rows = batch.select(
        "stock_symbol",
        "company_name",
        *[typed[c].alias(c) for c in ("as_of_date", "trade_date", "closing_price", "percent_change", "volume")],
        F.col("fetched_at").cast(T.TimestampNTZType()),
        *[F.col(c).alias(TIE_PREFIX + c) for c in TIES],
    )
    return rows.where(F.col("stock_symbol").isNotNull() & F.col("as_of_date").isNotNull())


def _board_order() -> list:
    """Newest snapshot first, then the latest fetch, then the raw text columns."""
    return [
        F.col("as_of_date").desc(),
        F.col("fetched_at").desc_nulls_last(),
        *[F.col(TIE_PREFIX + c).asc_nulls_last() for c in TIES],
    ]


def _versions(spark: SparkSession, board: str) -> list[int]:
    if not path_exists(spark, board):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(board)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def apply_board_batch(batch: DataFrame, epoch: int, board: str) -> None:
    """Merge one micro-batch into the board: newest snapshot per symbol wins."""
    spark = batch.sparkSession
    rows = board_rows(batch)
    earlier = [v for v in _versions(spark, board) if v <= epoch]
    if earlier:
        rows = spark.read.parquet(f"{board}/v={earlier[-1]}").unionByName(rows)
    latest = keep_first(rows, ["stock_symbol"], _board_order())
    latest.write.mode("overwrite").parquet(f"{board}/v={epoch + 1}")


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The newest complete board version, without its tie-break columns."""
    v = _versions(spark, board)[-1]
    return spark.read.parquet(f"{board}/v={v}").select(*BOARD_COLUMNS)


def start_board_stream(
    spark: SparkSession, source: str, board: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream from the raw quote log folder ``source`` into the board folder."""
    reader = spark.readStream.schema(RAW_QUOTE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source, only = stream_source(spark, source)
    if only:
        reader = reader.option("pathGlobFilter", only)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, e: apply_board_batch(df, e, board))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


__all__ = ["QUOTE_KEY", "apply_board_batch", "read_board", "start_board_stream"]
