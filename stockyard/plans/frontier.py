"""Stocks that no other stock beats in return, volatility and turnover taken together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.numeric import exact_mean

#: Tasks whose frontiers one task of the next round merges.
MERGED = 8


def _unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that no other row of the task beats; higher is better in every score."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        # Nothing beats what comes before it in this order, so each row meets only the frontier so far.
        rows = rows.sort_values(["calm", "gain", "size"], ascending=False, ignore_index=True)
        scores = list(zip(rows["calm"], rows["gain"], rows["size"], strict=True))
        front: list[tuple] = []
        stays = np.zeros(len(rows), bool)
        for i, own in enumerate(scores):
            if not any(other != own and other[1] >= own[1] and other[2] >= own[2] for other in front):
                stays[i] = True
                if not front or front[-1] != own:
                    front.append(own)
        kept = rows[stays]
    if kept is not None:
        yield kept


def stocks_on_the_frontier(snapshots: DataFrame) -> DataFrame:
    """Mean change, volatility and turnover of the stocks that are beaten by none.

    Every task first drops the stocks beaten within it; the rest is merged in rounds, a few tasks into one, so
    that a task holds only the frontiers of those before it.
    """
    change = F.col("percent_change")
    per_stock = snapshots.where(change.isNotNull()).groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("days"),
        exact_mean("percent_change", 6, T.DecimalType(24, 6)).alias("avg_return_pct"),
        F.round(F.stddev_samp(change.cast("double")), 6).alias("volatility_pct"),
        F.sum(F.coalesce("amount", F.lit(0).cast(T.DecimalType(22, 4)))).cast(T.DecimalType(32, 4)).alias("total_amount"),
    )
    columns = ["stock_symbol", "avg_return_pct", "volatility_pct", "total_amount"]
    rows = per_stock.where("days > 1").select(*columns, (-F.col("volatility_pct")).alias("calm"), F.col("avg_return_pct").alias("gain"), F.col("total_amount").alias("size"))
    rows = rows.mapInPandas(_unbeaten, rows.schema)
    tasks = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        rows = rows.repartition(tasks).mapInPandas(_unbeaten, rows.schema)
    return rows.select(columns)
