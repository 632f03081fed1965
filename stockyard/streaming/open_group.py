"""Groups of rows that a stream may still be receiving.

A poll or a scrape date can arrive spread over several micro-batches, but has to be applied as a
whole.  Groups land in order, so only the latest one can be incomplete: it is kept apart from the
history, in ``<target>_open`` (its result so far) and ``<target>_open_raw`` (its landed rows), and is
worked out anew with each batch that brings more of it.  When a later group begins, it joins the
history.  Every folder is named by its batch id, so a re-run batch replaces only its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import path_exists
from stockyard.sinks.tables import LOAD_COL, append_load, load_id


def _latest(spark: SparkSession, path: str, before: str | None = None) -> tuple[DataFrame, str] | None:
    """(rows, id) of the last load of ``path``, or of the last one earlier than ``before``."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.option("basePath", path).parquet(path)
    # Empty loads hold files too, and their folder names are read from the listing.
    names = {f.split(f"{LOAD_COL}=")[1].split("/")[0] for f in rows.inputFiles()}
    ids = sorted(x for x in names if before is None or x < before)
    return (spark.read.parquet(f"{path}/{LOAD_COL}={ids[-1]}"), ids[-1]) if ids else None


def with_open_rows(batch: DataFrame, target: str, epoch: int) -> DataFrame:
    """The batch and the landed rows of the group that earlier batches left open."""
    left = _latest(batch.sparkSession, f"{target}_open_raw", load_id(epoch))
    return batch if left is None else batch.unionByName(left[0].select(*batch.columns))


def keep_open(raw: DataFrame, result: DataFrame, target: str, epoch: int) -> None:
    """Store the landed rows and the result of the open group; written last, this completes the batch."""
    append_load(raw, f"{target}_open_raw", load_id(epoch))
    append_load(result, f"{target}_open", load_id(epoch))


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """All complete groups and the open one as it stands."""
    rows, last = _latest(spark, f"{target}_open")
    done = spark.read.option("basePath", target).parquet(target).where(F.col(LOAD_COL) <= last)
    return done.drop(LOAD_COL).unionByName(rows)
