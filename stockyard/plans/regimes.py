"""Calm and turbulent periods of a stock: the split of its history that describes its returns most cheaply."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Returns are whole numbers of 1/10000 inside the programme, so that sums of squares are exact.
_UNIT = 10_000
_ROUNDING = 1e-9


def cheapest_split(returns: np.ndarray, shortest: int = 10, floor: float = 0.0001) -> list[int]:
    """Starts of the regimes of returns given in 1/10000 percent.

    A regime of n returns costs n ln(v), v being their mean square or ``floor``, and every further one
    2 ln(all returns). Of equally cheap splits the one with fewer regimes wins, then the one with earlier breaks.
    Solved from the end: the cheapest rest after each start, over all ends of the regime that begins there.
    """
    n = len(returns)
    if n < 2 * shortest:
        return [0]
    squares = np.concatenate([[0], np.cumsum(returns.astype(np.int64) ** 2)])
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n], ends, change = 0.0, np.array([n]), 2 * np.log(n)
    for start in range(n - shortest, -1, -1):
        if start + shortest < n and np.isfinite(cost[start + shortest]):
            ends = np.append(ends, start + shortest)
        size = ends - start
        mean = np.maximum((squares[ends] - squares[start]) / (size * float(_UNIT) ** 2), floor)
        total = size * np.log(mean) + cost[ends] + np.where(ends < n, change, 0.0)
        least = total.min()
        close = np.flatnonzero(total <= least + _ROUNDING * max(1.0, abs(least)))
        best = min(close, key=lambda i: (count[ends[i]], ends[i]))
        cost[start], count[start], following[start] = total[best], count[ends[best]] + 1, ends[best]
    found = [0]
    while following[found[-1]] < n:
        found.append(int(following[found[-1]]))
    return found


def _regimes(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("trade_date")
    returns, dates = rows["change"].to_numpy(np.int64), rows["trade_date"].tolist()
    starts = cheapest_split(returns)
    parts = []
    for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(returns)], strict=True), start=1):
        mean = int((returns[a:b] ** 2).sum()) / ((b - a) * float(_UNIT) ** 2)
        parts.append((rows["stock_symbol"].iloc[0], number, dates[a], dates[b - 1], b - a, max(mean, 0.0001) ** 0.5))
    return pd.DataFrame(parts, columns=["stock_symbol", "regime", "first_date", "last_date", "trading_days", "volatility_pct"])


def return_regimes(snapshots: DataFrame) -> DataFrame:
    """One row per regime of each stock's daily changes. A group holds one stock's trading days."""
    rows = snapshots.where(F.col("percent_change").isNotNull())
    plain = rows.select("stock_symbol", "trade_date", (F.col("percent_change") * _UNIT).cast("bigint").alias("change"))
    return plain.groupBy("stock_symbol").applyInPandas(_regimes, "stock_symbol string, regime int, first_date date, last_date date, trading_days bigint, volatility_pct double")
