"""Stocks whose prices took the same path, even if some days earlier or later.

Paths are compared by dynamic time warping within a few days. Stocks are dealt into blocks, and every pair
of blocks is compared at once, in two passes. The first warps the stocks that are close date by date, which
tells how far each stock's nearest can be at most. The second takes all pairs: lower bounds of the distance,
a coarse one first, leave out those beyond that limit, and only the rest are warped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import settled

#: Most stocks per block, on average.
BLOCK = 4096
#: Few stocks are dealt into this many blocks, so that there are enough pairs of blocks to work on side by side.
_FEW = 8
#: Dates per step of the coarse bound.
_STEP = 8
#: Pairs warped at once, and stocks compared at once with a whole block.
_PAIRS, _ROWS = 2048, 32


def price_paths(snapshots: DataFrame) -> DataFrame:
    """(stock_symbol, path) with the standardised closing price of every trading date of the market.

    A missing price is the last one before it or, at the start, the first. Stocks without prices and
    those whose price never changed are left out. A path has one value per date of the calendar.
    """
    closes = settled(snapshots.select("stock_symbol", F.unix_date("trade_date").alias("day"), F.col("closing_price").cast("double").alias("price")))
    calendar = closes.agg(F.sort_array(F.collect_set("day"))).scalar()
    own = F.sort_array(F.collect_list(F.struct("day", "price"))).alias("own")
    prices = closes.where("price is not null").groupBy("stock_symbol").agg(own)

    @F.pandas_udf("array<double>")
    def path(days: pd.Series, prices: pd.Series, calendar: pd.Series) -> pd.Series:
        found = []
        for own, values, dates in zip(days, prices, calendar, strict=True):
            whole = values[np.maximum(np.searchsorted(own, dates, "right") - 1, 0)]
            found.append((whole - whole.mean()) / whole.std() if values.min() < values.max() else None)
        return pd.Series(found)

    return prices.select("stock_symbol", path("own.day", "own.price", calendar).alias("path")).where("path is not null")


def warped(a: np.ndarray, b: np.ndarray, reach: int) -> np.ndarray:
    """Squared distance of each path of ``a`` to the path in the same row of ``b``, pairing dates at most ``reach`` apart."""
    a, width = np.ascontiguousarray(a.T), 2 * reach + 1
    wide = np.pad(b.T, ((reach, reach), (0, 0)), constant_values=np.inf)
    costs = np.full((width + 1, a.shape[1]), np.inf)
    costs[reach] = 0  # place reach is the same date in both
    for i, values in enumerate(a):
        step = (wide[i : i + width] - values) ** 2
        least = np.minimum(costs[:-1], costs[1:])
        np.add(least[0], step[0], out=costs[0])
        for k in range(1, width):
            np.minimum(least[k], costs[k - 1], out=costs[k])
            costs[k] += step[k]
    return costs[reach]


def _warped_pairs(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, reach: int) -> np.ndarray:
    parts = [warped(a[i[at : at + _PAIRS]], b[j[at : at + _PAIRS]], reach) for at in range(0, len(i), _PAIRS)]
    return np.concatenate(parts) if parts else np.empty(0)


def _band(paths: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value of each path within ``reach`` dates."""
    around = np.lib.stride_tricks.sliding_window_view(np.pad(paths, ((0, 0), (reach, reach)), "edge"), 2 * reach + 1, axis=1)
    return around.min(axis=2), around.max(axis=2)


def _coarse(paths: np.ndarray) -> np.ndarray:
    """(steps, paths): means over steps of some dates, weighted so that squared gaps add up to a bound of the distance."""
    starts = np.arange(0, paths.shape[1], _STEP)
    lengths = np.diff(np.append(starts, paths.shape[1]))
    return np.ascontiguousarray((np.add.reduceat(paths, starts, axis=1) / np.sqrt(lengths)).T, dtype=np.float32)


def _outside(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far values lie outside a band, squared."""
    return np.maximum(np.maximum(values - high, low - values), 0) ** 2


def _within(a: np.ndarray, b: np.ndarray, most_a: np.ndarray, most_b: np.ndarray, reach: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose bounds allow a squared distance within the limit of either."""
    (low_a, high_a), (low_b, high_b) = _band(a, reach), _band(b, reach)
    means, low, high = _coarse(a), _coarse(low_b), _coarse(high_b)
    found = []
    for start in range(0, len(a), _ROWS):
        rows = slice(start, start + _ROWS)
        bound = sum(_outside(m[rows, None], lo, hi) for m, lo, hi in zip(means, low, high, strict=True))
        # The coarse bound is of single precision.
        i, j = np.nonzero(bound <= np.maximum(most_a[rows, None], most_b) * 1.001 + 0.001)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), _PAIRS):
            x, y = i[at : at + _PAIRS], j[at : at + _PAIRS]
            bound = np.maximum(_outside(a[x], low_b[y], high_b[y]).sum(axis=1), _outside(b[y], low_a[x], high_a[x]).sum(axis=1))
            close = bound <= np.maximum(most_a[x], most_b[y])
            x, y = x[close], y[close]
            found.append((x, y))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int))


def _close_by_date(a: np.ndarray, b: np.ndarray, count: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b``: for each path of either, the ``count`` of the other that are closest date by date."""
    # All paths have the same length, so the closest have the largest product.
    alike = a.astype(np.float32) @ b.astype(np.float32).T
    if same:
        np.fill_diagonal(alike, -np.inf)
    pairs = []
    for products in (alike, alike.T):
        near = np.argpartition(-products, min(count, products.shape[1]) - 1, axis=1)[:, :count]
        pairs.append((np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()))
    i, j = np.concatenate([pairs[0][0], pairs[1][1]]), np.concatenate([pairs[0][1], pairs[1][0]])
    i, j = (np.minimum(i, j), np.maximum(i, j)) if same else (i, j)
    return np.divmod(np.unique((i * len(b) + j)[i != j] if same else i * len(b) + j), len(b))


def _nearest(count: int, reach: int, limited: bool):
    """Of a pair of blocks, the ``count`` nearest of each stock; without limits, only of those close date by date."""

    def nearest(blocks: tuple, rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        same = blocks[0] == blocks[1]
        others = rows if same else others
        found = pd.DataFrame({"stock_symbol": [], "similar_symbol": [], "distance": []}, dtype=object)
        if len(rows) and len(others):
            a, b = np.stack(rows["path"].to_list()), np.stack(others["path"].to_list())
            if limited:
                i, j = _within(a, b, rows["most"].to_numpy(), others["most"].to_numpy(), reach, same)
            else:
                i, j = _close_by_date(a, b, 4 * count, same)
            distances = np.sqrt(_warped_pairs(a, b, i, j, reach))
            one, two = rows["stock_symbol"].to_numpy(object)[i], others["stock_symbol"].to_numpy(object)[j]
            names = pd.DataFrame({"stock_symbol": np.append(one, two), "similar_symbol": np.append(two, one)}, dtype=object)
            found = names.assign(distance=np.append(distances, distances)).sort_values(["stock_symbol", "distance", "similar_symbol"]).groupby("stock_symbol").head(count)
        return found

    return nearest


def _compared(stocks: DataFrame, blocks: int, count: int, reach: int) -> DataFrame:
    """The ``count`` nearest of each stock with their rank, from every pair of ``blocks`` blocks."""
    pairs = blocks * (blocks + 1) // 2
    block = F.pmod(F.xxhash64("stock_symbol"), F.lit(blocks)).cast("int")
    left = stocks.select("*", block.alias("one"), F.explode(F.sequence(block, F.lit(blocks - 1))).alias("two"))
    right = stocks.select("*", F.explode(F.sequence(F.lit(0), block)).alias("one"), block.alias("two")).where("one < two")
    sides = [side.repartition(pairs, "one", "two").groupBy("one", "two") for side in (left, right)]
    near = sides[0].cogroup(sides[1]).applyInPandas(_nearest(count, reach, "most" in stocks.columns), "stock_symbol string, similar_symbol string, distance double")
    order = Window.partitionBy("stock_symbol").orderBy("distance", "similar_symbol")
    return near.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= count)


def similar_price_paths(snapshots: DataFrame, count: int = 5, reach: int = 5) -> DataFrame:
    """The ``count`` stocks with the most similar price path for each stock, nearest first."""
    paths = settled(price_paths(snapshots))
    stocks = paths.count()
    blocks = max(-(-stocks // BLOCK), min(_FEW, stocks), 1)
    # The last of any ``count`` stocks is at least as far as the last of the nearest; rounding gets some room.
    most = (F.col("distance") * F.col("distance") * (1 + 1e-9) + 1e-9).alias("most")
    limits = _compared(paths, blocks, count, reach).where(F.col("rank") == count).select("stock_symbol", most)
    limited = settled(paths.join(limits, "stock_symbol", "left").withColumn("most", F.coalesce("most", F.lit(float("inf")))))
    return _compared(limited, blocks, count, reach).select("stock_symbol", "rank", "similar_symbol", "distance")
