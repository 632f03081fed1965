"""The corpus operators applied to the tables of a folder: documents, labels, embeddings, benchmark and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.archives import read_archives, write_archives
from stockyard.llm.chat import format_transcripts
from stockyard.llm.common import fold
from stockyard.llm.decontamination import find_leaks
from stockyard.llm.languages import identify_language, train_languages
from stockyard.llm.licences import scan_licences
from stockyard.llm.near_duplicates import near_duplicate_groups
from stockyard.llm.packing import pack_texts
from stockyard.llm.quality import score_quality, train_quality
from stockyard.llm.source_divergence import source_divergence
from stockyard.llm.token_counts import prefix_token_counts
from stockyard.llm.toxicity import score_toxicity, train_toxicity
from stockyard.llm.vector_search import nearest_neighbours
from stockyard.session import fresh_dir
from stockyard.sources.tables import read_table

#: Labels of one fold in five are kept for measuring the classifiers.
LABEL_FOLDS = 5


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(fold("doc_id", LABEL_FOLDS) != 0)


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical turns of all conversations."""
    return format_transcripts(read_table(spark, folder, "conversations"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licences(_documents(spark, folder).select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; the held-out fold's labels were not learned."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = train_quality(docs, training_labels(spark, folder).where("quality = 1"))
    held_out = (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; the held-out fold's labels were not learned."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = train_toxicity(docs, training_labels(spark, folder))
    held_out = (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of each document, whether they exceed a context of ``limit``, and how much of the text fits it."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _documents(spark, folder).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = prefix_token_counts(docs, file, budget=limit, steps=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fits")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that all documents are packed into."""
    return pack_texts(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; one fold in three was not learned from."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    return identify_language(docs.drop("lang"), train_languages(docs.where("not held_out"))).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items held by documents."""
    return find_leaks(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return source_divergence(_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The record of each page in a deduplicated archive, read back from it."""
    pages = read_table(spark, folder, "pages")
    records = read_archives(spark, write_archives(pages, fresh_dir(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
