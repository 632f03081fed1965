"""Company models: staging, one row per company with dense ids, untraded companies."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.components import connected_components
from stockyard.operators.dedup import dense_ids, keep_first
from stockyard.operators.joins import not_in
from stockyard.operators.quality import repeated_values
from stockyard.operators.set_similarity import similar_sets
from stockyard.schemas import COMPANY_COLUMNS


def stage_companies(raw: DataFrame) -> DataFrame:
    """The five company columns, every row and value unchanged."""
    return raw.select(
        F.col("company_id").cast("bigint"),
        "company_name",
        "stock_symbol",
        F.col("sector_id").cast("int"),
        "sector_name",
    )


def clean_companies(staged: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One row per source ``company_id``, renumbered 1..n in source id order.

    The survivor has the greatest name under binary order, a NULL name
    counting as greatest; remaining ties go to the smallest symbol, sector id
    and sector name.  NULL ids form one group and are numbered last.
    """
    kept = keep_first(
        staged,
        ["company_id"],
        [
            F.col("company_name").desc_nulls_first(),
            F.col("stock_symbol").asc_nulls_last(),
            F.col("sector_id").asc_nulls_last(),
            F.col("sector_name").asc_nulls_last(),
        ],
    )
    numbered = dense_ids(kept, [F.col("company_id").asc_nulls_last()], "__new_id")
    return numbered.select(
        F.col("__new_id").alias("company_id"),
        "company_name",
        "stock_symbol",
        "sector_id",
        "sector_name",
        F.lit(run_ts).cast("timestamp").alias("loaded_at"),
    )


def untraded_companies(companies: DataFrame, live: DataFrame) -> DataFrame:
    """Companies whose symbol is ``NOT IN`` the live quote symbols (SQL null semantics)."""
    return not_in(companies, "stock_symbol", live, "stock_symbol").select(*COMPANY_COLUMNS, "loaded_at")


def repeated_company_symbols(raw: DataFrame) -> DataFrame:
    """Symbols and names that occur in more than one raw company row."""
    return repeated_values(raw, "stock_symbol").unionByName(repeated_values(raw, "company_name"))


def symbol_sectors(companies: DataFrame) -> DataFrame:
    """Per symbol, the sector of its company row with the smallest ``company_id``."""
    rows = companies.where(F.col("stock_symbol").isNotNull())
    first = keep_first(rows, ["stock_symbol"], [F.col("company_id").asc_nulls_last()])
    return first.select("stock_symbol", "sector_id", "sector_name")


def company_identities(raw: DataFrame) -> DataFrame:
    """One row per real company: the rows of the raw list that share an id or a symbol, through any chain.

    Ids and symbols are the nodes of a graph and every distinct pair in the list links two of them, so
    a pair repeated in many rows counts once.  Rows with neither are left out.
    """
    by_id, by_symbol = F.concat(F.lit("i"), F.col("company_id").cast("string")), F.concat(F.lit("s"), F.col("stock_symbol"))
    entries = raw.groupBy("company_id", "stock_symbol", "company_name").agg(F.count(F.lit(1)).alias("__rows"))
    entries = entries.withColumn("node", F.coalesce(by_id, by_symbol)).where(F.col("node").isNotNull())
    links = entries.select(by_id.alias("a"), by_symbol.alias("b")).where("a is not null and b is not null").distinct()
    grouped = entries.join(connected_components(links), "node", "left")
    return (
        grouped.groupBy(F.coalesce("component", "node").alias("__company"))
        .agg(
            F.min("company_id").cast("bigint").alias("company_id"),
            F.min("stock_symbol").alias("stock_symbol"),
            F.array_sort(F.collect_set(F.col("company_id").cast("bigint"))).alias("company_ids"),
            F.array_sort(F.collect_set("stock_symbol")).alias("stock_symbols"),
            F.array_sort(F.collect_set("company_name")).alias("company_names"),
            F.sum("__rows").cast("bigint").alias("feed_rows"),
        )
        .drop("__company")
    )


def prepared_name(name: Column) -> Column:
    """A company name in lower case, without dots, extra blanks and the words for a limited company."""
    words = F.filter(F.split(F.lower(name), r"[\s.]+"), lambda w: ~w.isin("", "ltd", "limited"))
    return F.array_join(words, " ")


def name_sequences(name: Column) -> Column:
    """The different three-character sequences of a name, sorted; a shorter name is its own only one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.substr(name, i, F.lit(3)))))


def company_name_matches(raw: DataFrame, share: Decimal = Decimal("0.8")) -> DataFrame:
    """Pairs of company ids with nearly the same name: at least ``share`` of the sequences of both in common.

    Names with the same sequences are compared once, whatever number of ids they have.
    """
    name = prepared_name(F.col("company_name"))
    ids = raw.where(F.col("company_id").isNotNull()).select(F.col("company_id").cast("bigint").alias("id"), name.alias("name"), "stock_symbol")
    named = ids.where("name != ''").select("id", name_sequences(F.col("name")).alias("set")).distinct()
    sets = named.select("set").distinct()
    equal = sets.select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets, "set", share).unionByName(equal)
    left, right = named.toDF("id_a", "a"), named.toDF("id_b", "b")
    found = pairs.join(left, "a").join(right, "b").where("id_a != id_b")
    smaller, greater = F.least("id_a", "id_b"), F.greatest("id_a", "id_b")
    best = found.groupBy(smaller.alias("company_id_a"), greater.alias("company_id_b")).agg(F.max("similarity").alias("similarity"))
    symbols = ids.where(F.col("stock_symbol").isNotNull()).select("id", "stock_symbol").distinct()
    listed = symbols.toDF("company_id_a", "symbol").join(best, "company_id_a").join(symbols.toDF("company_id_b", "symbol"), ["company_id_b", "symbol"])
    shared = listed.select("company_id_a", "company_id_b", F.lit(True).alias("shared")).distinct()
    keys = ["company_id_a", "company_id_b"]
    return best.join(shared, keys, "left").select(*keys, "similarity", F.coalesce("shared", F.lit(False)).alias("shared_symbol"))
