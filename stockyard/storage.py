"""Small file operations on the storage that Spark reads and writes, through Hadoop's file system API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Folders that this process wrote. Only these may be removed again.
_made: set[str] = set()


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Sorted paths below ``folder`` that match ``pattern``, relative to it; none if it is absent."""
    found = _system(spark, folder).globStatus(_path(spark, f"{folder}/{pattern}")) or []
    depth = pattern.count("/") + 1
    return sorted("/".join(s.getPath().toString().split("/")[-depth:]) for s in found)


def publish(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file in one step: readers see all of it or nothing. Fails if it exists."""
    fs, whole = _system(spark, path), f"{path}.{uuid.uuid4().hex}.tmp"
    out = fs.create(_path(spark, whole))
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(_path(spark, path)) or not fs.rename(_path(spark, whole), _path(spark, path)):
        fs.delete(_path(spark, whole), False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    stream = _system(spark, path).open(_path(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a name that is not taken."""
    fs = _system(spark, source)
    fs.mkdirs(_path(spark, target).getParent())
    if fs.exists(_path(spark, target)) or not fs.rename(_path(spark, source), _path(spark, target)):
        raise FileExistsError(target)


def made(path: str) -> str:
    """Note that this process writes ``path``."""
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if this process wrote it; whether it is gone."""
    if path not in _made:
        return False
    _system(spark, path).delete(_path(spark, path), True)
    _made.discard(path)
    return True
