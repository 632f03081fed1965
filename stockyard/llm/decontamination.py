"""Documents that hold test items of a benchmark.

The items are indexed once, for ranking by BM25. Every passage of every document is a query: blocks
of items whose best possible score stays under the threshold are passed over, all other items are
scored. Items found are then looked for word by word in the whole document, question and answer.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Share of an item's word shingles that a document must hold, and the least share of its question and of its answer,
#: in shingles or in words that stand in order where the item was matched.
OVERLAP, PART_OVERLAP = 0.8, 0.5
#: Share of the score of an item against itself from which a passage retrieves it.
RETRIEVE = 0.6
#: Share of that score that common words may bring alone.
ASIDE = 0.55
#: Documents whose words tell which of the items' words are common. This steers speed, never results.
COMMON_SAMPLE = 1000
#: Words of a passage at least; passages overlap by half and are twice as long as the longest item.
PASSAGE = 64
BLOCK_ITEMS = 4
#: Items in one index; larger benchmarks are searched index by index.
INDEX_ITEMS = 1_000
K1, B = 1.2, 0.75
#: Every ASCII character that is neither letter nor digit ends a word.
_ENDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_ENDS).split()


def _shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def words_in_order(part: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists."""
    places: dict[bytes, int] = defaultdict(int)
    for i, w in enumerate(part):
        places[w] |= 1 << i
    every = (1 << len(part)) - 1
    # Bit i is cleared once the common subsequence grows at word i of the part.
    open_ = every
    for w in text:
        if w in places:
            met = open_ & places[w]
            open_ = (open_ + met | open_ - met) & every
    return len(part) - open_.bit_count()


class BenchmarkIndex:
    """Inverted index of test items with the highest weight of each word in each block of items."""

    def __init__(self, items: list[tuple[int, str]], common: Counter[bytes] | None = None) -> None:
        held = [(i, w) for i, t in items if (w := text_words(t))]
        self.ids = [i for i, _ in held]
        self.words = [w for _, w in held]
        self.passage = max([PASSAGE, *(2 * len(w) for w in self.words)])
        texts_with = Counter(w for words in self.words for w in set(words))
        mean = sum(map(len, self.words)) / max(len(self.words), 1)
        self.numbers = {w: n for n, w in enumerate(texts_with)}
        #: [block][word] -> [(item, weight)]; an item's weights add up to 1.
        self.blocks: list[dict[int, list[tuple[int, float]]]] = []
        weights = []
        for words in self.words:
            own = {
                w: log(1 + (len(self.words) - texts_with[w] + 0.5) / (texts_with[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                for w, n in Counter(words).items()
            }
            total = sum(own.values())
            weights.append({w: x / total for w, x in own.items()})
        for start in range(0, len(weights), BLOCK_ITEMS):
            postings = defaultdict(list)
            for item, own in enumerate(weights[start : start + BLOCK_ITEMS], start):
                for w, x in own.items():
                    postings[self.numbers[w]].append((item, x))
            self.blocks.append(postings)
        #: The highest weight of each word in each block.
        self.highest = np.zeros((len(self.numbers) + 1, len(self.blocks)), np.float32)
        for block, postings in enumerate(self.blocks):
            for w, found in postings.items():
                self.highest[w, block] = max(x for _, x in found)
        self._choose_needed(weights, common or texts_with)

    def _choose_needed(self, weights: list[dict[bytes, float]], common: Counter[bytes]) -> None:
        """Set common words aside while they make up at most ``ASIDE`` of any item. The others, the
        needed ones, must then reach the rest of the threshold before a passage can retrieve anything."""
        self.reach = np.zeros(len(self.numbers) + 1)
        holders = defaultdict(list)
        for item, own in enumerate(weights):
            for w in own:
                holders[w].append(item)
        aside = [0.0] * len(weights)
        for w in sorted(holders, key=lambda w: (-common[w], len(w), w)):
            if all(aside[i] + weights[i][w] <= ASIDE for i in holders[w]):
                for i in holders[w]:
                    aside[i] += weights[i][w]
            else:
                self.reach[self.numbers[w]] = max(weights[i][w] for i in holders[w])

    def retrieve(self, passage: np.ndarray) -> dict[int, float]:
        """Items whose score for a passage, given as distinct word numbers, reaches the threshold."""
        found: dict[int, float] = {}
        for block in np.flatnonzero(self.highest[passage].sum(axis=0) >= RETRIEVE - 1e-5):
            scores: dict[int, float] = defaultdict(float)
            for w in self.blocks[block].keys() & set(passage.tolist()):
                for item, weight in self.blocks[block][w]:
                    scores[item] += weight
            found |= {i: s for i, s in scores.items() if s >= RETRIEVE - 1e-5}
        return found

    def _overlap(self, item: int, text: list[bytes], shingles: dict[int, set]) -> float:
        """Share of the item's shingles in the text; 0 unless its question and its answer are both there."""
        words = self.words[item]

        def share(part: list[bytes]) -> float:
            size = min(SHINGLE, len(part))
            if size not in shingles:
                shingles[size] = _shingles(text, size)
            own = _shingles(part, size)
            return len(own & shingles[size]) / len(own)

        whole = share(words)
        if whole < OVERLAP:
            return 0.0
        split = max(1, len(words) * 2 // 3)
        for start, end in ((0, split), (split if split < len(words) else 0, len(words))):
            # One changed word breaks up to five shingles, which can be most of a short part.
            if share(words[start:end]) < PART_OVERLAP and not self._in_order(words, start, end, text):
                return 0.0
        return whole

    @staticmethod
    def _in_order(words: list[bytes], start: int, end: int, text: list[bytes]) -> bool:
        """Whether enough words of the item's part stand in order at a place where the text holds some of its shingles."""
        size = min(SHINGLE, len(words))
        offsets = defaultdict(list)
        for i, shingle in enumerate(zip(*(words[i:] for i in range(size)), strict=False)):
            offsets[shingle].append(i)
        tried = set()
        for at, shingle in enumerate(zip(*(text[i:] for i in range(size)), strict=False)):
            for begins in {at - i for i in offsets.get(shingle, ())} - tried:
                tried.add(begins)
                place = text[max(0, begins + start - SHINGLE) : max(0, begins + end + SHINGLE)]
                if words_in_order(words[start:end], place) >= PART_OVERLAP * (end - start):
                    return True
        return False

    def search(self, text: str | None) -> list[dict[str, float]]:
        """Items that a text holds, by id, with their retrieval score and overlap."""
        words = text_words(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(len(self.numbers))), np.int64, len(words))
        step = self.passage // 2
        last = max(0, -(-len(words) // step) - 2)
        starts = np.arange(last + 1) * step
        reach = np.concatenate([[0.0], np.cumsum(self.reach[numbers])])
        possible = reach[np.minimum(starts + self.passage, len(words))] - reach[np.minimum(starts, len(words))] >= RETRIEVE - ASIDE - 1e-9
        scores: dict[int, float] = {}
        for start in starts[possible].tolist():
            for item, score in self.retrieve(np.unique(numbers[start : start + self.passage])).items():
                scores[item] = max(score, scores.get(item, 0.0))
        shingles: dict[int, set] = {}
        found = [(self.ids[i], s, self._overlap(i, words, shingles)) for i, s in scores.items()]
        return [{"item_id": i, "score": s, "overlap": o} for i, s, o in sorted(found) if o >= OVERLAP]


def _search(text: str, items: list[tuple[int, str]], common: Counter[bytes]) -> Column:
    index = BenchmarkIndex(items, common)

    @F.pandas_udf("array<struct<item_id: long, score: double, overlap: double>>")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([index.search(t) for t in texts], dtype=object)

    return searched(text)


def _held_items(docs: DataFrame, benchmark: DataFrame, text: str) -> Column:
    """The column of items held by each document's text."""
    some = docs.select(F.substring(text, 1, 5000)).limit(COMMON_SAMPLE).toLocalIterator()
    common = Counter(w for (t,) in some for w in set(text_words(t)))
    rows = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator()]
    parts = [rows[i : i + INDEX_ITEMS] for i in range(0, len(rows), INDEX_ITEMS)] or [[]]
    return reduce(lambda a, b: F.concat(a, b), [_search(text, p, common) for p in parts])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, score, overlap) for each test item that a document holds.

    ``benchmark`` has item_id and text. Items without an id or without words are never found, nor is
    anything in NULL or empty texts; repeated rows each give their own result.
    """
    held = docs.select(F.col(key).alias(key), _held_items(docs, benchmark, text).alias("held"))
    return held.select(key, F.explode("held").alias("held")).select(key, "held.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a test item."""
    return docs.where(F.size(_held_items(docs, benchmark, text)) == 0)
