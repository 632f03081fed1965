"""Groups of brokers that buy together more than chance would have it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.components import connected_components
from stockyard.session import settled


def merged_groups(links: dict[tuple[str, str], int], total: int) -> dict[str, str]:
    """The group of each broker: groups merge, best gain first, while a merger gains anything.

    The gain is 2 ``total`` times the weight between two groups less the product of their link weights. Equal
    gains go to the smaller names. Only linked groups can gain.
    """
    weight: dict[str, int] = {}
    between: dict[str, dict[str, int]] = {}
    for (a, b), w in links.items():
        for x, y in ((a, b), (b, a)):
            weight[x] = weight.get(x, 0) + w
            between.setdefault(x, {})[y] = w
    group = {broker: broker for broker in weight}
    while True:
        gains = [(weight[a] * weight[b] - 2 * total * w, a, b) for a, near in between.items() for b, w in near.items() if a < b]
        loss, a, b = min(gains, default=(0, "", ""))
        if loss >= 0:
            return group
        weight[a] += weight.pop(b)
        for near, w in between.pop(b).items():
            del between[near][b]
            if near != a:
                between[a][near] = between[near][a] = between[a].get(near, 0) + w
        group = {broker: a if own == b else own for broker, own in group.items()}


def _grouped(links: pd.DataFrame) -> pd.DataFrame:
    weights = {(a, b): int(w) for a, b, w in zip(links["broker_a"], links["broker_b"], links["weight"], strict=True)}
    group = merged_groups(weights, int(links["total"].iloc[0]))
    return pd.DataFrame(group.items(), columns=["broker_id", "group_id"])


def broker_groups(pairs: DataFrame) -> DataFrame:
    """Group of each broker in ``pairs`` (broker_a, broker_b, bought_together), with the weight of its links.

    Brokers without a chain of links between them never share a group, so each connected part is grouped on
    its own; it holds at most one row per pair of brokers.
    """
    links = settled(pairs.select("broker_a", "broker_b", F.col("bought_together").alias("weight")))
    parts = connected_components(links.select(F.col("broker_a").alias("a"), F.col("broker_b").alias("b")))
    total = links.agg(F.sum("weight")).scalar()
    placed = links.withColumn("total", total).join(parts.withColumnRenamed("node", "broker_a"), "broker_a")
    groups = settled(placed.groupBy("component").applyInPandas(_grouped, "broker_id string, group_id string"))
    both = links.unionByName(links.select(F.col("broker_b").alias("broker_a"), F.col("broker_a").alias("broker_b"), "weight"))
    own, other = groups.toDF("broker_a", "group_id"), groups.toDF("broker_b", "other_group")
    sums = both.join(own, "broker_a").join(other, "broker_b").groupBy(F.col("broker_a").alias("broker_id"), "group_id").agg(
        F.sum("weight").alias("link_weight"), F.coalesce(F.sum(F.when(F.col("group_id") == F.col("other_group"), F.col("weight"))), F.lit(0)).alias("group_link_weight")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return sums.join(sizes, "group_id").select("broker_id", "group_id", "group_size", "link_weight", "group_link_weight")
