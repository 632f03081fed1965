"""How far the sources of a language differ in the words they use.

Each source of a language is a column of word counts over the language's vocabulary. Most words are
rare, so most entries of a column are 0, 1 or 2. The vocabulary is dealt into blocks; in each block
the words are reordered so that those with equal counts stand together, and every column is kept as
runs of one value. Two columns are compared run by run: their boundaries are intersected and the
difference of a run counts once for every word in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import settled

#: Words compared together in one task.
BLOCK = 16_384
#: Bytes of a text that are split into words at a time.
SLICE = 1 << 20
#: Different words a task counts before it hands its counts on.
HELD = 500_000
#: Shares are whole numbers out of this.
UNIT = 1_000
_LETTERS = bytes(b if b >= 128 else (b | 32 if chr(b).isalpha() else 32) for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time: runs of ASCII letters, lower-cased, and of non-ASCII characters."""
    plain = text.translate(_LETTERS)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + SLICE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places and texts of each word by language and source. A row with an empty word stands for the source itself."""
    places: dict[tuple[str, str], Counter[bytes]] = {}
    texts: dict[tuple[str, str], Counter[bytes]] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, source), found in places.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [b"", *found], "places": [0, *found.values()], "texts": [0, *map(texts[lang, source].__getitem__, found)]})
        places.clear()
        texts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            own, seen = places.setdefault((lang, source), Counter()), set()
            for words in _words(bytes(text)):
                own.update(words)
                seen.update(words)
            texts.setdefault((lang, source), Counter()).update(seen)
        if sum(map(len, places.values())) > HELD:
            yield from rows()
    yield from rows()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), exactly, by long division in steps of ``UNIT``."""
    whole, rest = np.zeros(len(counts), np.int64), counts + 2
    for _ in range(3):
        rest = rest * UNIT
        whole = whole * UNIT + rest // (total + 2 * terms)
        rest = rest % (total + 2 * terms)
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def runs(at: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, counts) of the runs of a column of ``size`` counts that are 0 but at the ascending places ``at``."""
    starts = np.concatenate([[0], at, at + 1])
    values = np.concatenate([[0], counts, np.zeros(len(at), np.int64)])
    # At one place the later entry holds: a count over the end of the run before it.
    rank = np.concatenate([[0], np.full(len(at), 2), np.ones(len(at), np.int64)])
    order = np.lexsort((rank, starts))
    starts, values = starts[order], values[order]
    last = np.append(starts[1:] != starts[:-1], True) & (starts < size)
    starts, values = starts[last], values[last]
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return starts[new], values[new]


def intersected(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, lengths, run of a, run of b) of the pieces that two columns' run starts cut the block into."""
    starts = np.union1d(a, b)
    return starts, np.diff(np.append(starts, size)), np.searchsorted(a, starts, "right") - 1, np.searchsorted(b, starts, "right") - 1


def _clustered(term: np.ndarray, source: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The place of each word once words with equal counts in every source stand together."""
    order = np.lexsort((source, term))
    cells = np.stack([source[order], counts[order]], axis=1)
    ends = np.searchsorted(term[order], np.arange(size), "right")
    columns = [cells[a:b].tobytes() for a, b in zip(np.append(0, ends)[:-1], ends, strict=True)]
    place = np.empty(size, np.int64)
    place[sorted(range(size), key=columns.__getitem__)] = np.arange(size)
    return place


def _compared(top: int):
    def compare(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        """Differences of all sources of one language, and each one's ``top`` overused words, over one block of words."""
        # The sources with the fewest words come first: equal counts cluster best where they vary least.
        sources = sources.sort_values(["places", "source"]).reset_index(drop=True)
        names, terms = sources["source"].tolist(), int(sources["terms"][0])
        code, words = pd.factorize(cells["term"])
        number = {name: i for i, name in enumerate(names)}
        source, counts = cells["source"].map(number).to_numpy(np.int64), cells["places"].to_numpy(np.int64)
        size = len(words)
        place = _clustered(code, source, counts, size)
        at = place[code] if size else code
        order = np.lexsort((at, source))
        at, counts, source = at[order], counts[order], source[order]
        bounds = np.searchsorted(source, np.arange(len(names) + 1))
        columns = []
        for i, total in enumerate(sources["places"].tolist()):
            starts, values = runs(at[bounds[i] : bounds[i + 1]], counts[bounds[i] : bounds[i + 1]], size)
            columns.append((starts, shares(values, total, terms) if size else values, values))
        found = []
        for i, (starts, p, _) in enumerate(columns):
            for j in range(i):
                _, lengths, own, other = intersected(starts, columns[j][0], size)
                value = int((difference(p[own], columns[j][1][other]) * lengths).sum()) if size else 0
                found += [(names[i], "pair", names[j], value), (names[j], "pair", names[i], value)]
        if size:
            whole = np.zeros(size, np.int64)
            np.add.at(whole, at, counts)
            starts, values = runs(np.arange(size), whole, size)
            q = shares(values, int(sources["places"].sum()), terms)
            by_place = np.empty(size, object)
            by_place[place] = words
            for name, (own_starts, p, count) in zip(names, columns, strict=True):
                cut, lengths, own, other = intersected(own_starts, starts, size)
                over = (count[own] > 0) & (p[own] > q[other])
                value, cut, lengths = difference(p[own], q[other])[over], cut[over], lengths[over]
                order = np.argsort(-value, kind="stable")
                kept = np.searchsorted(np.cumsum(lengths[order]), top) + 1
                # Runs as good as the last one kept may hold words that come earlier.
                order = order[value[order] >= value[order[min(kept, len(order)) - 1]]] if len(order) else order
                items = [(-int(value[r]), w) for r in order for w in by_place[cut[r] : cut[r] + lengths[r]]]
                found += [(name, "term", w.decode("utf-8", "replace"), -v) for v, w in sorted(items)[:top]]
        out = pd.DataFrame(found, columns=["source", "part", "item", "value"])
        out.insert(0, "lang", sources["language"][0])
        return out

    return compare


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_texts: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others and from the language as a whole.

    A language keeps the words found in at least ``min_texts`` of its texts. A word's share in a source is
    1 + floor(10^9 (places + 2) / (all places + 2 words kept)), and the difference of two shares is
    floor((p - q)^2 / (p + q)). One row per source and item, ranked from 1 by value, then by item:

    * part "pair": every other source of the language, with the sum of differences over all kept words;
    * part "term": the ``top`` words that the source uses more than the language does.

    NULL texts, languages and sources count as ''. A source without words is compared like any other; with no
    words kept, all pairs have value 0. An only source has no pairs, and an empty table gives no rows.
    """
    blank = F.lit("")
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), blank).alias("lang"), F.coalesce(F.col(source).cast("string"), blank).alias("source"), F.coalesce(F.col(text), blank).cast("binary").alias("text"))
    counted = texts.mapInPandas(_counted, "lang string, source string, term binary, places long, texts long")
    # One exchange serves both groupings. A task sends at most one row per source and word, so no word is hot.
    cells = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("places").alias("places"), F.sum("texts").alias("texts"))
    words = settled(cells.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "places")).alias("cells")).where((F.col("texts") >= min_texts) | (F.octet_length("term") == 0)))
    kept = F.octet_length("term") > 0
    sizes = words.groupBy("lang").agg(F.count_if(kept).alias("terms")).withColumn("blocks", F.greatest(F.ceil(F.col("terms") / BLOCK), F.lit(1)).cast("int"))
    flat = words.select("lang", "term", F.inline("cells"))
    sources = flat.groupBy("lang", "source").agg(F.sum("places").alias("places")).join(sizes, "lang")
    dealt = words.where(kept).join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    blocks = dealt.select("lang", "block", "term", F.inline("cells")).groupBy("lang", "block")
    numbers = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("number")
    everywhere = sources.select(F.col("lang").alias("language"), "source", "places", "terms", numbers).groupBy("language", "number")
    found = blocks.cogroup(everywhere).applyInPandas(_compared(top), "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order).cast("int")).where((F.col("part") == "pair") | (F.col("rank") <= top))
