"""Merging the load folders of a history into few files, while others read and add to it.

A compaction writes the rows of all finished loads to a new folder and then publishes one small file,
``<table>_versions/<number>``, which names that folder and the last load in it. From then on the table is
that folder and the loads after it; until then it is what it was. A stop before that file leaves only a
folder that no version names, and the next compaction starts afresh.

A reader announces the version it reads in ``<table>_readers``. Folders of versions that are neither
current nor being read are removed, if this process wrote them; the others are reported, because what
earlier processes left is for the owner of the storage to delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from stockyard.sinks.tables import LOAD_COL, MERGED, finished_loads, read_folders, version_of, version_folders
from stockyard.storage import made, names_in, publish, remove_made


def _readers(target: str) -> str:
    return f"{target}_readers"


@contextmanager
def reading(spark: SparkSession, target: str) -> Iterator[DataFrame]:
    """The rows of ``target`` as they are now. Compactions keep their files until the block ends."""
    while True:
        version = version_of(spark, target)
        notice = made(f"{_readers(target)}/{version.number:09d}-{uuid.uuid4().hex}")
        publish(spark, notice)
        # A compaction that began to clean up before the notice was there has published by now.
        if version_of(spark, target) == version:
            break
        remove_made(spark, notice)
    try:
        yield read_folders(spark, version_folders(spark, target, version))
    finally:
        remove_made(spark, notice)


def compact_loads(spark: SparkSession, target: str, order: Sequence[Column]) -> list[str]:
    """Merge the loads of ``target``; returns folders no version needs that other processes wrote.

    Rows are dealt into files by ranges of ``order``, so a reader that filters on its first column skips
    most files; ``order`` has to tell rows apart well enough for no range to be much larger than others.
    Nothing is rewritten if no load was added since the last compaction. One compaction runs at a time.
    """
    version = version_of(spark, target)
    loads = [x for x in finished_loads(spark, target) if x > version.covers]
    marked = finished_loads(spark, f"{target}_marks")
    if marked:
        # The next append still has to read the loads that stopped before their mark was written.
        without = [x for x in loads if x not in marked]
        loads = [x for x in loads if not without or x < without[0]]
    parts = [f"{target}{MERGED}/{version.folder}"] * bool(version.folder) + [f"{target}/{LOAD_COL}={x}" for x in loads]
    if loads and len(parts) > 1:
        number = version.number + 1
        folder = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        rows = read_folders(spark, parts)
        rows.repartitionByRange(*order).write.parquet(made(f"{target}{MERGED}/{folder}"))
        publish(spark, f"{target}_versions/{number:09d}", json.dumps([folder, loads[-1]]))
    return remove_unread(spark, target)


def remove_unread(spark: SparkSession, target: str) -> list[str]:
    """Remove the folders that neither the current version nor a reader needs; returns those left to the owner."""
    current = version_of(spark, target)
    read = {int(name.split("-")[0]) for name in names_in(spark, _readers(target)) if not name.endswith(".tmp")}
    needed = {folder for v in {current, *(version_of(spark, target, n) for n in read)} for folder in version_folders(spark, target, v)}
    stored = [f"{target}{MERGED}/{name}" for name in names_in(spark, f"{target}{MERGED}")]
    stored += [f"{target}/{LOAD_COL}={x}" for x in finished_loads(spark, target)]
    return [folder for folder in stored if folder not in needed and not remove_made(spark, folder)]
