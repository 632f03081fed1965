"""Pairs of sets that share most of their items, found without comparing all pairs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, items: str, share: Decimal) -> DataFrame:
    """(a, b, similarity) of different sets with at least ``share`` of their joint items in common; a < b.

    ``sets`` has one row per different set, its items sorted in the column ``items``. Two such sets share at
    least one of their rarest items, so only sets that meet in these prefixes and are similar in size are
    compared. Rare items have few sets, which keeps the join small however common other items are.
    """
    counts = sets.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("sets"))
    ranked = sets.select(items, F.explode(items).alias("item")).join(counts, "item").groupBy(items)
    by_rarity = ranked.agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("rare"))
    size = F.size(items)
    # Sets of n items need ceil(share n) in common, so one of the n - ceil(share n) + 1 rarest is.
    prefix = size - F.ceil(size * F.lit(share)).cast("int") + 1
    short = by_rarity.select(F.col(items).alias("set"), size.alias("size"), F.explode(F.slice("rare", F.lit(1), prefix)).alias("rare"))
    met = short.select("set", "size", F.col("rare.item").alias("item"))
    left, right = met.toDF("a", "a_size", "item"), met.toDF("b", "b_size", "item")
    close = (F.col("a_size") >= F.col("b_size") * F.lit(share)) & (F.col("b_size") >= F.col("a_size") * F.lit(share))
    pairs = left.join(right, "item").where(close & (F.col("a") < F.col("b"))).select("a", "b").distinct()
    both = F.size(F.array_intersect("a", "b"))
    either: Column = F.size("a") + F.size("b") - both
    return pairs.where(both >= either * F.lit(share)).select("a", "b", (both / either).alias("similarity"))
