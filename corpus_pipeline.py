"""Turns raw documents into packed training sequences.

Each stage works on what the one before it kept: bad texts go, then toxic ones, then all but one of
each group of near duplicates, then those that hold benchmark items; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.llm.decontamination import without_leaks
from stockyard.llm.near_duplicates import keep_one_per_group
from stockyard.llm.packing import pack_texts
from stockyard.llm.quality import score_quality, train_quality
from stockyard.llm.queries import training_labels
from stockyard.llm.toxicity import score_toxicity, train_toxicity
from stockyard.session import fresh_dir
from stockyard.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = train_quality(docs, training_labels(spark, sf_dir).where("quality = 1"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_texts(docs, contents=True)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
