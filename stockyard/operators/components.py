"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import settled


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of one batch by a tree for each of its components, rooted at the smallest node."""
    for batch in batches:
        root: dict[Any, Any] = {}

        def find(x: Any) -> Any:
            top = x
            while root.setdefault(top, top) != top:
                top = root[top]
            while root[x] != top:
                root[x], x = top, root[x]
            return top

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
        pairs = [(find(x), x) for x in root]
        yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"]).astype(batch.dtypes)


def thinned(links: DataFrame) -> DataFrame:
    """Links (a, b) with the same components and, in each batch of rows, at most one link per node."""
    links = links.select("a", "b")
    return links.mapInPandas(_forest, links.schema)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest reachable node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. The number of links never grows and the rounds grow
    with the logarithm of the longest chain. Each round is written to the checkpoint folder.
    """
    links = settled(thinned(links).where("a != b").distinct())
    before = None
    while True:
        both = links.unionByName(links.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").selectExpr("m as a", "b").where("a != b").distinct()
        down = large.selectExpr("greatest(a, b) as u", "least(a, b) as v")
        lowest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(lowest, "u")
        links = settled(
            small.selectExpr("m as a", "v as b").unionByName(small.selectExpr("m as a", "u as b")).where("a != b").distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    return links.selectExpr("b as node", "a as component").unionByName(links.selectExpr("a as node", "a as component").distinct())
