"""Language identification with interpolated Kneser-Ney character models, one per language.

Counts cover all training texts: each task counts the character sequences of its texts per language,
Spark adds them up, and the tables that result are bounded by the number of hash values. The
probability of every sequence, of each length, is worked out once and kept in sorted hash arrays; a
sequence met in no training text backs off to its last characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import spread

#: Characters in a sequence.
ORDER = 4
#: Bits of a symbol. 0 stands for anything that is not a letter, 1 to 26 for a to z; all other letters
#: share the rest, which bounds the tables of every language.
SYMBOL_BITS = 6
#: Characters handled at once.
SLICE = 2_000_000
DISCOUNT = 0.75
#: One training text in this many is kept out of the models that set the limits of rejection.
CALIBRATION = 10
#: Share of those texts that the limits accept, and the room added, since few texts show little of their spread.
ACCEPTED, ROOM = 0.999, 1.25
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """Symbol of every code point, by its lower-case letter."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            low = ord(c.lower()[0])
            table[point] = low - 96 if c.isascii() else 27 + low % 37
    return table


def _slices(texts: pd.Series) -> Iterator[pd.Series]:
    """Consecutive texts of about ``SLICE`` characters together."""
    slots = (texts.str.len().fillna(0).cumsum() // SLICE).to_numpy()
    for slot in np.unique(slots):
        yield texts[slots == slot]


def _sequences(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the last ``ORDER`` characters at each letter or word end, its text's number, whether
    each text has a letter). Runs of other characters count as one blank."""
    joined = "\n\n".join(t or "" for t in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t or "") + 2 for t in texts])
    symbols = _symbols()[points]
    owner = np.repeat(np.arange(len(lengths)), lengths)[: len(points)]
    kept = (symbols > 0) | np.concatenate([[False], symbols[:-1] > 0])
    symbols, owner = symbols[kept], owner[kept]
    hashes = np.zeros(len(symbols), np.int32)
    for back in range(ORDER):
        moved = np.zeros_like(symbols)
        moved[back:] = np.where(owner[back:] == owner[: len(owner) - back], symbols[: len(symbols) - back], 0)
        hashes |= moved << SYMBOL_BITS * back
    lettered = np.zeros(len(lengths), bool)
    lettered[owner] = True
    return hashes, owner, lettered


def sequence_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """(lang, gram, n, n_learned): occurrences of each character sequence in all texts of each language,
    and in those not kept for calibration."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, kept), rows in batch.groupby(["lang", "kept"]):
                for texts in _slices(rows["text"]):
                    grams, n = np.unique(_sequences(texts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n, "n_learned": 0 if kept else n})

    counts = _known(docs, text, language).mapInPandas(counted, "lang string, gram long, n long, n_learned long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("n_learned").alias("n_learned"))


def _known(docs: DataFrame, text: str, language: str) -> DataFrame:
    """(lang, text, kept): texts of known language and whether they are kept for calibration."""
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    kept = F.pmod(F.xxhash64(F.col(text)), F.lit(CALIBRATION)) == 0
    return known.select(F.col(language).alias("lang"), F.col(text).alias("text"), kept.alias("kept"))


@dataclass(frozen=True)
class Order:
    """Sequences of one length, sorted, with their log probability in each language, and the contexts
    before their last character with the log weight each gives to shorter sequences."""

    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each number is among the sorted keys, where)."""
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return keys[at] == asked, at


@dataclass(frozen=True)
class LanguageModels:
    """The orders, longest first, and the most nats per character accepted in each language."""

    languages: list[str]
    orders: tuple[Order, ...]
    limits: np.ndarray

    def log_probability(self, grams: np.ndarray, shorter: int = 0) -> np.ndarray:
        """Of the last character of any sequences of ``ORDER`` - ``shorter`` characters, in each language."""
        if shorter == ORDER:
            return np.full((len(grams), len(self.languages)), -np.log(1 << SYMBOL_BITS))
        order = self.orders[shorter]
        stored, at = _find(order.grams, grams)
        logs = order.logs[at].astype(float)
        rest = grams[~stored]
        if len(rest):
            met, at = _find(order.contexts, rest >> SYMBOL_BITS)
            weights = np.where(met[:, None], order.weights[at], 0)
            logs[~stored] = weights + self.log_probability(rest & ((1 << SYMBOL_BITS * (ORDER - shorter - 1)) - 1), shorter + 1)
        return logs

    def cross_entropy(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """(nats per character of each text under each language, whether the text has a letter)."""
        hashes, owner, lettered = _sequences(texts)
        places, table = _places(self.orders[0].grams.tobytes())[hashes], self.orders[0].logs
        unseen = places == len(table)
        if unseen.any():
            rare, own = np.unique(hashes[unseen], return_inverse=True)
            places[unseen] = len(table) + own
            table = np.vstack([table, self.log_probability(rare.astype(np.int64))])
        sizes = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        sums = [np.bincount(owner, weights=table[:, k][places], minlength=len(texts)) for k in range(len(self.languages))]
        return -np.stack(sums, axis=1) / sizes[:, None], lettered


@cache
def _places(grams: bytes) -> np.ndarray:
    """Where each possible hash stands in the sorted array; the array's length for those not in it."""
    known = np.frombuffer(grams, np.int64)
    places = np.full(1 << SYMBOL_BITS * ORDER, len(known), np.int32)
    places[known] = np.arange(len(known))
    return places


def _shorter(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order`` - 1 characters of the sequences, and how many different characters stand before each."""
    return np.unique(grams & ((1 << SYMBOL_BITS * (order - 1)) - 1), return_counts=True)


def _orders(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[Order, ...]:
    """All orders from the sequences of ``ORDER`` characters and their counts in each language.

    Below the highest order the number of different characters seen before a sequence is its count.
    """
    levels = [tables]
    for order in range(ORDER, 1, -1):
        levels.append([_shorter(grams, order) for grams, _ in levels[-1]])
    orders: list[Order] = []
    for order, level in enumerate(reversed(levels), 1):
        grams = np.unique(np.concatenate([g for g, _ in level]))
        contexts = np.unique(grams >> SYMBOL_BITS)
        if orders:
            below = orders[-1]
            lower = np.exp(below.logs[_find(below.grams, grams & ((1 << SYMBOL_BITS * (order - 1)) - 1))[1]])
        else:
            lower = np.full((len(grams), len(tables)), 1 / (1 << SYMBOL_BITS))
        context = np.searchsorted(contexts, grams >> SYMBOL_BITS)
        logs, weights = np.empty(lower.shape), np.empty((len(contexts), len(tables)))
        for k, (own, counts) in enumerate(level):
            count = np.zeros(len(grams))
            count[np.searchsorted(grams, own)] = counts
            total = np.bincount(context, weights=count, minlength=len(contexts))
            kinds = np.bincount(context, weights=count > 0, minlength=len(contexts))
            # A context that the language never had leaves everything to the shorter sequences.
            share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            logs[:, k] = np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context] + share[context] * lower[:, k])
            weights[:, k] = np.log(share)
        orders.append(Order(grams, logs, contexts, weights))
    return tuple(reversed(orders))


def _models(table: pd.DataFrame, count: str) -> LanguageModels:
    rows = table[table[count] > 0]
    languages = sorted(rows["lang"].unique())
    own = [rows[rows["lang"] == lang] for lang in languages]
    orders = _orders([(r["gram"].to_numpy(), r[count].to_numpy()) for r in own]) if own else ()
    return LanguageModels(languages, orders, np.full(len(languages), np.inf))


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModels | None:
    """Models of every language in ``docs``; None if no row has both a text and a language.

    The limits of rejection come from texts that the models used for them have not seen. A language
    without such texts has no limit.
    """
    table = sequence_counts(docs, text, language).toPandas().sort_values(["lang", "gram"])
    if table.empty:
        return None
    models, partial = _models(table, "n"), _models(table, "n_learned")

    @F.pandas_udf("double")
    def needed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, langs in batches:
            nats = [partial.cross_entropy(part)[0] for part in _slices(texts)]
            own = np.searchsorted(partial.languages, langs.to_numpy(str))
            yield pd.Series(np.concatenate(nats)[np.arange(len(texts)), own] if nats else [], dtype=float)

    if partial.languages:
        kept = _known(docs, text, language).where(F.col("kept") & F.col("lang").isin(partial.languages))
        limits = kept.select("lang", needed("text", "lang").alias("nats")).groupBy("lang").agg(F.percentile_approx("nats", ACCEPTED).alias("limit"))
        for row in limits.collect():
            models.limits[models.languages.index(row["lang"])] = ROOM * row["limit"]
    return models


def identify_language(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and accepted.

    lang_pred is the language whose model needs the fewest nats per character, ties to the first by
    name; ``und`` for a text that is NULL or has no letter, or when there are no models. score, 0 to
    1, weighs that language against the others. accepted is false where the text needs more nats than
    nearly all texts of that language do: it is probably in a language without a model.
    Columns of the same names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if models is None or not len(texts):
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
                continue
            found = [models.cross_entropy(part) for part in _slices(texts)]
            nats, lettered = (np.concatenate(x) for x in zip(*found, strict=True))
            best = nats.argmin(axis=1)
            least = nats.min(axis=1)
            weight = 1 / np.exp(20 * (least[:, None] - nats)).sum(axis=1)
            names = np.where(lettered, np.array(models.languages, object)[best], UNKNOWN)
            yield pd.DataFrame({"lang_pred": names, "score": np.where(lettered, weight, 0.0), "accepted": lettered & (least <= models.limits[best])})

    return spread(docs, identified(text), ["lang_pred", "score", "accepted"])
