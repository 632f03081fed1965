"""Helpers the corpus operators share: fold hashing, bounded samples and result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import settled


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1: CRC-32 of the key as text. A NULL key falls in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 7) -> DataFrame:
    """At most ``rows`` rows, those with the smallest hash of ``key``: the same rows on every run."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(rows)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ends in ``name`` and that no column of ``df`` has."""
    return "_" * max(map(len, df.columns)) + name


def spread(df: DataFrame, found: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct ``found`` as columns, in place of columns of those names."""
    kept = [f"`{c}`" for c in df.columns if c.lower() not in names]
    own = free_name(df, "found")
    return df.select(*kept, found.alias(own)).select(*kept, *(F.col(f"{own}.{n}").alias(n) for n in names))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> tuple[DataFrame, float]:
    """(number, half, label, text) of at most ``per_class`` labelled rows of each class, and the share of label 1 among all labels.

    Texts are whole and stay in Spark. ``half`` is 0 or 1, by turns within a class.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).join(
        docs.select(F.col(key).alias("_key")).distinct(), "_key", "left_semi"
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = hashed_sample(known.where("label = 0"), "_key", per_class).unionByName(hashed_sample(known.where("label = 1"), "_key", per_class))
    order = Window.partitionBy("label").orderBy(F.xxhash64(F.lit(7), "_key"), "_key")
    numbered = picked.withColumn("number", F.row_number().over(order)).withColumn("half", F.col("number") % 2)
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text"))
    return settled(texts.join(F.broadcast(numbered), "_key").select("number", "half", "label", "text")), counts.get(1, 0) / max(sum(counts.values()), 1)
