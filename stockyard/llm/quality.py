"""Text quality learned from trusted positives and unlabelled text.

Only good texts are labelled with confidence; the web text they are compared with holds good and bad
ones. The classifier minimises the non-negative unbiased risk: the loss of calling unlabelled text
bad, less the share of it that good texts explain, which may not fall below zero. That needs the
share of good texts in the corpus, which is estimated from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import hashed_sample, spread

#: Trusted and unlabelled texts that training reads at most.
TRUSTED_SAMPLE = 6000
UNLABELLED_SAMPLE = 12000
BINS = 200
FEATURES = 12


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text: how far it repeats itself and what it is made of. An empty text has only zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * FEATURES
    size, letters = len(text), "".join(words)
    distinct = len(set(words))
    lines = [line for line in text.split("\n") if line.strip()]
    plain = np.frombuffer(letters.encode("utf-8", "surrogatepass"), np.uint8)
    upper = float(((plain >= 65) & (plain <= 90)).mean())
    digits = float(((plain >= 48) & (plain <= 57)).mean())
    marks = float(((plain < 48) | (plain > 57) & (plain < 65) | (plain > 90) & (plain < 97) | (plain > 122) & (plain < 128)).mean())
    return [
        np.log(distinct) / np.log(len(words) + 1),
        sum(map(str.__eq__, words, words[1:])) / len(words),
        upper,
        digits,
        marks,
        sum(w.isupper() for w in words) / len(words),
        min(len(letters) / len(words), 30) / 10,
        np.log1p(len(words)) / 10,
        1 - len(set(lines)) / len(lines),
        min(size / len(lines), 2000) / 1000,
        sum(w[-1] in ".,;:!?" for w in words) / len(words),
        sum(not w[0].isalnum() for w in words) / len(words),
    ]


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts]).reshape(-1, FEATURES)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_expanded((features - self.centre) / self.spread) @ self.weights, -30, 30)))


def _expanded(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -6, 6)
    return np.column_stack([np.ones(len(x)), x, x**2 / 6])


def fit_positive_unlabelled(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03) -> QualityModel:
    """A logistic model of the chance that a text is good, by non-negative unbiased risk.

    ``prior`` is the share of good texts among the unlabelled ones.
    """
    centre, width = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    good, mixed = (_expanded((x - centre) / width) for x in (trusted, unlabelled))
    weights, mean, square = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, mixed))
        bad_risk = -np.log(1 - p_mixed + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
        bad_slope = mixed.T @ p_mixed / len(mixed) - prior * good.T @ p_good / len(good)
        # Below zero the bad risk fits noise: step back out of it and leave the good risk alone.
        slope = prior * good.T @ (p_good - 1) / len(good) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + 1e-3 * weights
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, width, weights)


def _bins(text: Column, model: QualityModel) -> Column:
    @F.pandas_udf("int")
    def binned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series((model.score(_features(texts)) * (BINS - 1)).astype(np.int32))

    return binned(text)


def good_share(docs: DataFrame, text: str, trusted: np.ndarray, model: QualityModel) -> float:
    """Share of good texts in the whole corpus.

    Above any score, the corpus holds at least this share of the good texts found there, so the
    smallest ratio of both tails bounds it. Tails with under a tenth of the trusted texts are too noisy.
    """
    corpus = np.zeros(BINS)
    for row in docs.groupBy(_bins(F.col(text), model).alias("bin")).count().collect():
        corpus[row["bin"]] = row["count"]
    known = np.bincount((model.score(trusted) * (BINS - 1)).astype(int), minlength=BINS)
    tail_corpus, tail_known = (np.cumsum(x[::-1]) / max(x.sum(), 1) for x in (corpus, known))
    firm = tail_known >= 0.1
    return float(np.clip((tail_corpus[firm] / tail_known[firm]).min(), 0.05, 0.99))


def train_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel | None:
    """A model from ``docs`` and the keys of texts known to be good (``trusted``); None without any of those."""
    ids = docs.select(F.col(key).alias("_key"))
    good = hashed_sample(ids.join(trusted.select(F.col(key).alias("_key")), "_key", "left_semi"), "_key", TRUSTED_SAMPLE)
    mixed = hashed_sample(ids, "_key", UNLABELLED_SAMPLE)
    picked = good.withColumn("trusted", F.lit(True)).unionByName(mixed.withColumn("trusted", F.lit(False)))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(texts)), dtype=object)

    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(picked), "_key").select("trusted", measured("text").alias("x")).toPandas()
    known, other = (np.array(rows.loc[rows["trusted"] == t, "x"].tolist()).reshape(-1, FEATURES) for t in (True, False))
    if not len(known) or not len(other):
        return None
    first = fit_positive_unlabelled(known, other, 0.5)
    return fit_positive_unlabelled(known, other, good_share(docs, text, known, first))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with score, 0 to 1 and higher for better texts, and predicted, 1 from ``threshold`` on.

    NULL counts as an empty text, which is scored like any other. Without a model every text is
    good (score 1). Columns of the same names are replaced.
    """

    @F.pandas_udf("score double, predicted int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            score = np.ones(len(texts)) if model is None else model.score(_features(texts))
            yield pd.DataFrame({"score": score, "predicted": (score >= threshold).astype(np.int32)})

    return spread(docs, scored(text), ["score", "predicted"])
