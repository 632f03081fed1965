"""Parquet tables: full rebuilds, append-only loads, incremental history and keyed merges.

Plain Parquet has no transactions, so appends are made safe by giving every
load its own folder ``<table>/load=<id>``: a retried load overwrites only its
own folder, and the high-water mark of an incremental append is computed
without it.  A load counts once it is finished: one whose run was stopped is
ignored and written again.  Keyed merges write a new version folder ``<table>/v=<n>`` and
readers take the highest complete version, so a failed merge leaves the
previous version intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.dedup import keep_first
from stockyard.storage import made, move, names_in, publish, read_text, remove_made

LOAD_COL = "load"
#: Ending of the folder that holds merged loads.
MERGED = "_merged"
VERSION_COL = "v"


def replace_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Rebuild the table at ``path`` from ``df`` and return it read back.

    The new rows are a new version; until it is complete, and after a stopped rebuild, ``read_version`` gives
    the old ones. The version before it stays for those who still read it, older ones of this process go.
    """
    spark = df.sparkSession
    last = _latest_version(spark, path) or 0
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.parquet(made(f"{path}/{VERSION_COL}={last + 1}"))
    remove_made(spark, f"{path}/{VERSION_COL}={last - 1}")
    return read_version(spark, path)


def load_id(n: int) -> str:
    """Folder-safe, order-preserving id of the n-th load."""
    return f"L{n:09d}"


def append_load(df: DataFrame, target: str, load: str, compression: str | None = None) -> None:
    """Write ``df`` as the load ``load`` of ``target``; rerunning a load replaces only it."""
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.parquet(made(f"{target}/{LOAD_COL}={load}"))


def append_loads(df: DataFrame, target: str) -> None:
    """Write ``df`` as several loads in one job: each row goes to the load that its column ``LOAD_COL`` names."""
    spark, staged = df.sparkSession, f"{target}_staged-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", LOAD_COL).write.partitionBy(LOAD_COL).parquet(made(staged))
    for name in names_in(spark, staged, f"{LOAD_COL}=*"):
        publish(spark, f"{staged}/{name}/_SUCCESS")
        move(spark, f"{staged}/{name}", made(f"{target}/{name}"))
    remove_made(spark, staged)


class Version(NamedTuple):
    """What a table consists of: a folder of merged loads, if any, and the loads after ``covers``."""

    number: int = 0
    folder: str = ""
    covers: str = ""


def version_of(spark: SparkSession, target: str, number: int | None = None) -> Version:
    """Version ``number`` of ``target``, or the current one."""
    if number is None:
        found = names_in(spark, f"{target}_versions", "?????????")
        number = int(found[-1]) if found else 0
    return Version(number, *json.loads(read_text(spark, f"{target}_versions/{number:09d}"))) if number else Version()


def version_folders(spark: SparkSession, target: str, version: Version) -> list[str]:
    """The folders with the rows of ``version`` and of the loads added since."""
    loads = [f"{target}/{LOAD_COL}={x}" for x in finished_loads(spark, target) if x > version.covers]
    return [f"{target}{MERGED}/{version.folder}"] * bool(version.folder) + loads


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The rows of some load folders, without the load column."""
    return spark.read.option("recursiveFileLookup", True).parquet(*folders)


def read_loads(spark: SparkSession, target: str, exclude: str | None = None) -> DataFrame | None:
    """All finished loads of ``target`` as one frame without the load column; None if there are none."""
    folders = [x for x in version_folders(spark, target, version_of(spark, target)) if x != f"{target}/{LOAD_COL}={exclude}"]
    return read_folders(spark, folders) if folders else None


def finished_loads(spark: SparkSession, target: str) -> list[str]:
    """Ids of the loads of ``target`` that were written to their end, in order."""
    return [name.split("/")[0].removeprefix(f"{LOAD_COL}=") for name in names_in(spark, target, f"{LOAD_COL}=*/_SUCCESS")]


def _write_mark(spark: SparkSession, target: str, col: str, load: str) -> None:
    """Record the greatest ``col`` of a load under the load's id in ``<target>_marks``."""
    rows = spark.read.parquet(f"{target}/{LOAD_COL}={load}")
    append_load(rows.agg(F.max(col).alias("mark")), f"{target}_marks", load)


def next_load(spark: SparkSession, target: str) -> str:
    """Id of the load after the last finished one of ``target``."""
    known = [version_of(spark, target).covers, *finished_loads(spark, target)]
    return load_id(max(int(x[1:] or 0) for x in known) + 1)


def append_newer(new: DataFrame, target: str, col: str, load: str) -> DataFrame:
    """Append the rows of ``new`` whose ``col`` is strictly greater than the target's maximum.

    An absent or empty target counts as a first run and takes every row, so
    late rows and rows equal to the stored maximum never enter later, and a
    replay of the same input adds nothing.  The maximum comes from the
    per-load marks, not from a scan of the history, and never leaves Spark, so
    no time zone can shift it.  A load that stopped before its mark was written
    gets it now; one that stopped earlier does not count.  Returns the target
    read back.
    """
    spark = new.sparkSession
    marked = finished_loads(spark, f"{target}_marks")
    for stopped in finished_loads(spark, target):
        if stopped not in (load, *marked):
            _write_mark(spark, target, col, stopped)
    marks = read_loads(spark, f"{target}_marks", exclude=load)
    take = new
    if marks is not None:
        mark = marks.select(F.max("mark")).scalar()
        take = new.where(mark.isNull() | (F.col(col) > mark))
    append_load(take, target, load)
    _write_mark(spark, target, col, load)
    return read_loads(spark, target)


def _latest_version(spark: SparkSession, target: str) -> int | None:
    complete = names_in(spark, target, f"{VERSION_COL}=*/_SUCCESS")
    return max((int(name.split("/")[0].split("=")[1]) for name in complete), default=None)


def version_folder(spark: SparkSession, target: str) -> str | None:
    """The folder with the latest complete version of a table; None if there is none."""
    v = _latest_version(spark, target)
    return None if v is None else f"{target}/{VERSION_COL}={v}"


def read_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest complete version of a rebuilt or merged table; None if there is none."""
    folder = version_folder(spark, target)
    return None if folder is None else spark.read.parquet(folder)


def merge_by_key(
    updates: DataFrame, target: str, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``: a stored key takes the new values.

    ``updates`` may hold several rows per key (several polls at once); the
    first under ``order`` wins, which must rank later fetches first.  The
    merged table is written as a new version; returns it read back.
    """
    spark = updates.sparkSession
    current = _latest_version(spark, target)
    fresh = keep_first(updates, key, order)
    if current is None:
        merged = fresh
        nxt = 1
    else:
        old = spark.read.parquet(f"{target}/{VERSION_COL}={current}")
        kept = old.join(fresh.select(*key), list(key), "left_anti")
        merged = kept.unionByName(fresh)
        nxt = current + 1
    merged.write.mode("overwrite").parquet(f"{target}/{VERSION_COL}={nxt}")
    return spark.read.parquet(f"{target}/{VERSION_COL}={nxt}")
