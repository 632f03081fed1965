"""Toxicity of whole texts: a recurrent network reads every overlapping window of words.

The network sees each word through two inputs, learned from a bounded sample of labelled texts: how
much more often the word itself occurs in toxic texts, and how much more often its character
sequences do, which also covers spellings never seen before. A text is as toxic as its worst window.
Texts are read whole, in training as in scoring, some windows at a time.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm import recurrent
from stockyard.llm.common import labelled_sample, spread

WINDOW = 32
STRIDE = 16
#: Labelled texts of each class that training reads at most.
SAMPLE = 1500
WORD = re.compile(r"[^\W_]+")
#: Every run of letters and digits is read as overlapping parts of up to ``PART`` characters, one every
#: ``PART_STEP``, since it can hold several words. A run no longer than that is its own only part.
PART, PART_STEP = 12, 4
#: Characters of a text that are split into words at a time, up to the next blank.
SLICE = 1 << 18
#: Words whose windows are held at a time.
HELD = 256 * STRIDE
_REMEMBERED = 500_000


def _pieces(word: str) -> set[str]:
    """Character sequences of three and of five, with the word's edges marked."""
    edged = f"^{word}$"
    return {edged[i : i + n] for n in (3, 5) for i in range(len(edged) - n + 1)}


def _leaning(toxic: Counter[str], clean: Counter[str], toxics: int, cleans: int) -> dict[str, float]:
    """Log ratio of the share of toxic texts with an item to the share expected, drawn to 0 where few texts have it."""
    found = {}
    for item in toxic.keys() | clean.keys():
        a, b = toxic[item] / toxics, clean[item] / cleans
        rare = 3 / (toxics + cleans)
        if toxic[item] + clean[item] > 1 and abs(lean := log((a + rare) / (b + rare))) > 0.4:
            found[item] = lean
    return found


@dataclass
class WordInputs:
    """Inputs of the network for any word."""

    words: dict[str, float]
    pieces: dict[str, float]
    places: dict[str, int] = field(default_factory=dict, repr=False)
    rows: array = field(default_factory=lambda: array("f"), repr=False)

    @classmethod
    def learned(cls, counts: dict[tuple[int, int, bool], Counter[str]], sizes: Counter[tuple[int, int]], halves: tuple[int, ...]) -> WordInputs:
        """From the texts of some halves with each word and each piece, and the number of texts, by half and label."""
        texts = [max(sum(sizes[half, label] for half in halves), 1) for label in (1, 0)]
        return cls(*(_leaning(*(sum((counts[half, label, piece] for half in halves), Counter()) for label in (1, 0)), *texts) for piece in (False, True)))

    def __call__(self, words: list[str]) -> np.ndarray:
        """(words, 3) inputs: the word, its strongest piece and the mean of its pieces."""
        places = self.places
        if len(places) > _REMEMBERED:
            places.clear()
            self.rows = array("f")
        lean = self.pieces.get
        for word in words:
            if word in places:
                continue
            leans = [lean(p, 0.0) for p in _pieces(word)]
            places[word] = len(places)
            self.rows.extend((self.words.get(word, 0.0), max(leans), sum(leans) / len(leans)))
        rows = np.frombuffer(self.rows, np.float32).reshape(-1, 3)
        return rows[np.fromiter(map(places.__getitem__, words), np.int64, len(words))]


def _windows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(steps, windows, inputs) of all overlapping windows of a text and which steps hold a word."""
    count = max(1, -(-(len(inputs) - WINDOW) // STRIDE) + 1)
    padded = np.zeros(((count - 1) * STRIDE + WINDOW, inputs.shape[1]), np.float32)
    padded[: len(inputs)] = inputs
    at = np.arange(WINDOW)[:, None] + np.arange(count) * STRIDE
    return padded[at], at < max(len(inputs), 1)


@dataclass
class ToxicityModel:
    inputs: WordInputs
    weights: recurrent.Weights
    #: Factors of the worst window's logit and of the logarithm of the number of windows, and the offset.
    scale: np.ndarray

    def worst(self, texts: Iterable[str | None], inputs: WordInputs | None = None) -> np.ndarray:
        """(worst logit, log number of windows, 1) of each text."""
        found, batch, own = [], [], []
        for i, text in enumerate(texts):
            found.append([-np.inf, 0.0, 1.0])
            for part in _blocks(inputs or self.inputs, text):
                batch.append(_windows(part))
                own.append(np.full(batch[-1][0].shape[1], i))
                if sum(map(len, own)) >= 2048:
                    self._read(found, batch, own)
                    batch, own = [], []
        if own:
            self._read(found, batch, own)
        rows = np.array(found).reshape(-1, 3)
        rows[:, 1] = np.log(rows[:, 1])
        return rows

    def _read(self, found: list[list[float]], batch: list[tuple[np.ndarray, np.ndarray]], own: list[np.ndarray]) -> None:
        logit = recurrent.logits(np.concatenate([b[0] for b in batch], axis=1), np.concatenate([b[1] for b in batch], axis=1), self.weights)
        at = 0
        for part in own:
            row = found[part[0]]
            row[0], row[1] = max(row[0], float(logit[at : at + len(part)].max())), row[1] + len(part)
            at += len(part)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) @ self.scale, -30, 30)))


def _words(text: str | None) -> Iterator[list[str]]:
    """The lower-case words of a text, some at a time."""
    text, start = text or "", 0
    while start < len(text):
        blank = text.find(" ", start + SLICE)
        end = len(text) if blank < 0 else blank
        words = []
        for run in WORD.findall(text[start:end].lower()):
            words += [run] if len(run) <= PART else [run[i : i + PART] for i in range(0, len(run) - PART + PART_STEP, PART_STEP)]
        yield words
        start = end


def _blocks(inputs: WordInputs, text: str | None) -> Iterator[np.ndarray]:
    """Inputs of a text's words, at most ``HELD`` new ones at a time; the windows of all blocks are those of the text."""
    held: list[str] = []
    for words in _words(text):
        held += words
        start = 0
        while len(held) - start > HELD + WINDOW:
            yield inputs(held[start : start + HELD + WINDOW - STRIDE])
            start += HELD
        held = held[start:]
    yield inputs(held)


def _word_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The number of texts with each word, by half and label."""
    found: dict[tuple[int, int], Counter[str]] = {}
    for batch in batches:
        for half, label, text in zip(batch["half"], batch["label"], batch["text"], strict=True):
            found.setdefault((half, label), Counter()).update(set().union(*_words(text)))
    for (half, label), words in found.items():
        yield pd.DataFrame({"half": half, "label": label, "piece": False, "item": list(words), "texts": list(words.values())})


def _with_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words given and their character sequences, each sequence with the texts of all its words."""
    for batch in batches:
        yield batch
        for (half, label), words in batch.groupby(["half", "label"]):
            pieces: Counter[str] = Counter()
            for word, texts in zip(words["item"], words["texts"].tolist(), strict=True):
                for piece in _pieces(word):
                    pieces[piece] += texts
            yield pd.DataFrame({"half": half, "label": label, "piece": True, "item": list(pieces), "texts": list(pieces.values())})


def _examples(inputs: list[WordInputs]):
    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The window of each text with the strongest input and, of clean texts, one more at random."""
        for batch in batches:
            rows = []
            for number, half, label, text in zip(batch["number"], batch["half"], batch["label"], batch["text"], strict=True):
                rng, total, worst, other = np.random.default_rng(int(number)), 0, (-np.inf, -1), (0, -1)
                for part in _blocks(inputs[half], text):
                    windows, filled = _windows(part)
                    strongest = windows.max(axis=2).max(axis=0)
                    best, count = int(strongest.argmax()), windows.shape[1]
                    if strongest[best] > worst[0]:
                        worst = (strongest[best], total + best, windows[:, best], filled[:, best])
                    # Each window of the text is kept with the same chance.
                    if rng.random() < count / (total + count):
                        at = int(rng.integers(count))
                        other = (0, total + at, windows[:, at], filled[:, at])
                    total += count
                kept = (worst,) if label or worst[1] == other[1] else (worst, other)
                rows += [(number, label, x.astype(np.float32).tobytes(), f.tobytes()) for _, _, x, f in kept]
            yield pd.DataFrame(rows, columns=["number", "label", "x", "filled"])

    return examples


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel | None:
    """A model from at most ``SAMPLE`` labelled texts of each class; None without texts of both classes.

    The texts are read in Spark. What comes back are the words and sequences found in several of them and at
    most two windows of each.
    """
    sample, share = labelled_sample(docs, labels, key, text, label, SAMPLE)
    sizes = Counter({(r.half, r.label): r["count"] for r in sample.groupBy("half", "label").count().collect()})
    if len({kind for _, kind in sizes}) < 2:
        return None
    columns = "half int, label int, piece boolean, item string, texts long"
    group = ["half", "label", "piece", "item"]
    words = sample.mapInPandas(_word_texts, columns).groupBy(group).agg(F.sum("texts").alias("texts"))
    items = words.mapInPandas(_with_pieces, columns).groupBy(group).agg(F.sum("texts").alias("texts"))
    # An item of a single text teaches nothing about others.
    several = F.sum("texts").over(Window.partitionBy("piece", "item")) > 1
    counts = {(half, kind, piece): Counter() for half in (0, 1) for kind in (0, 1) for piece in (False, True)}
    for r in items.withColumn("several", several).where("several").toPandas().itertuples():
        counts[r.half, r.label, r.piece][r.item] = r.texts
    # Each half is read with inputs learned from the other, as unseen texts will be.
    other = [WordInputs.learned(counts, sizes, (1 - half,)) for half in (0, 1)]
    found = sample.select("number", "half", "label", "text").mapInPandas(_examples(other), "number int, label int, x binary, filled binary")
    rows = found.toPandas().sort_values(["number", "label", "x"], ignore_index=True)
    x = np.stack([np.frombuffer(b, np.float32).reshape(WINDOW, -1) for b in rows["x"]], axis=1)
    filled = np.stack([np.frombuffer(b, bool) for b in rows["filled"]], axis=1)
    weights = recurrent.train(x, filled, rows["label"].to_numpy(np.float32))
    model = ToxicityModel(WordInputs.learned(counts, sizes, (0, 1)), weights, np.array([1.0, 0.0, 0.0]))

    def worst(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for half, own in batch.groupby("half"):
                yield pd.DataFrame(model.worst(own["text"], other[half]), columns=["logit", "windows", "one"]).assign(label=own["label"].to_numpy())

    read = sample.mapInPandas(worst, "logit double, windows double, one double, label int").toPandas().sort_values(["label", "logit", "windows"])
    return ToxicityModel(model.inputs, weights, _scale(read[["logit", "windows", "one"]].to_numpy(), read["label"].to_numpy(bool), share))


def _scale(found: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Logistic fit of the labels to what ``worst`` finds, with each class weighted by its share of the labels."""
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    scale = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ scale, -30, 30)))
        slope = found.T @ (weight * (p - toxic)) + 0.1 * scale
        curve = (found * (weight * p * (1 - p))[:, None]).T @ found + 0.1 * np.eye(3)
        scale -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return scale


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with score, 0 to 1, and predicted, 1 from ``threshold`` on.

    NULL and empty texts are scored as one window without words. Without a model every score is 0.
    Columns of the same names are replaced.
    """

    @F.pandas_udf("score double, predicted int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            score = np.zeros(len(texts)) if model is None or not len(texts) else np.concatenate([model.score(texts[i : i + 500]) for i in range(0, len(texts), 500)])
            yield pd.DataFrame({"score": score, "predicted": (score >= threshold).astype(np.int32)})

    return spread(docs, scored(text), ["score", "predicted"])
