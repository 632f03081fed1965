"""Near duplicates by SimHash: fingerprints that differ in at most two bits are linked.

Links are found by covering: the first 46 of the 64 bits form two blocks of 23, and the perfect
Golay code has a codeword within 3 bits of every block. A fingerprint lives at its nearest pair of
codewords (its anchor) and is also sent to every anchor at most two bits further away than that
radius. Two fingerprints within two bits of each other therefore always meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import free_name
from stockyard.operators.components import connected_components
from stockyard.session import settled

BLOCK_BITS = 23
RADIUS = 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the binary Golay code.
GENERATOR = 0b110001110101


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, unsigned; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and each shingle counts as often as it
    occurs. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(join(words), 42)]
    else:
        hashes = [digest(join(s), 42) for s in zip(*(words[i:] for i in range(shingle_words)), strict=False)]
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = np.array(hashes[start : start + 4096], np.uint64)
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` of a string column as a long with the same 64 bits. NULL counts as empty."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return prints(text)


def _syndromes(blocks: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit block modulo the generator; codewords leave none."""
    rest = blocks.astype(np.int64)
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def _steps(beyond: int) -> list[list[np.ndarray]]:
    """``[excess][syndrome]``: the bit changes that lead from a block to codewords ``RADIUS`` + excess
    bits away, or within ``RADIUS`` for excess 0."""
    found = []
    for excess in range(beyond + 1):
        weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
        changes = np.array([sum(1 << b for b in c) for w in weights for c in combinations(range(BLOCK_BITS), w)], np.int64)
        marks = _syndromes(changes)
        order = np.argsort(marks, kind="stable")
        found.append(np.split(changes[order], np.searchsorted(marks[order], np.arange(1, 1 << 11))))
    return found


def anchors(prints: np.ndarray, beyond: int) -> list[np.ndarray]:
    """For each fingerprint, the anchors at most ``beyond`` bits outside the covering radius, nearest first."""
    steps, mask = _steps(beyond), (1 << BLOCK_BITS) - 1
    low, high = prints & mask, prints >> BLOCK_BITS & mask
    out = []
    for x, y, sx, sy in zip(low, high, _syndromes(low), _syndromes(high), strict=True):
        near = [(x ^ steps[i][sx])[:, None] | (y ^ steps[j][sy])[None, :] << BLOCK_BITS for i in range(beyond + 1) for j in range(beyond + 1 - i)]
        out.append(np.concatenate([n.ravel() for n in near]))
    return out


def _anchor_column(beyond: int) -> Callable[[Column], Column]:
    @F.pandas_udf("array<long>")
    def sent(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prints in batches:
            yield pd.Series(anchors(prints.to_numpy(np.int64), beyond), dtype=object)

    return sent


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b), a < b, between the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    home = prints.select(F.col("fp").alias("a"), F.element_at(_anchor_column(0)("fp"), 1).alias("anchor"))
    sent = prints.select(F.col("fp").alias("b"), F.explode(_anchor_column(max_bits)("fp")).alias("anchor"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return home.join(sent, "anchor").where(close).select("a", "b")


def _linked(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, first, component) for each fingerprint of the rows (fp, first), with the least ``first`` of its rows."""
    prints = settled(rows.groupBy("fp").agg(F.min("first").alias("first")))
    groups = connected_components(near_links(prints.select("fp"), max_bits))
    return prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` the smallest key reachable over links between
    fingerprints, the row's own included. Equal fingerprints are compared once, however many rows
    share them. Empty and NULL texts have fingerprint zero and are linked like any other. Rows with
    a NULL key keep their row and take the group's smallest known key. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = settled(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fp")))
    linked = _linked(rows.select("fp", F.col("key").alias("first")), max_bits)
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("fp", "component_id")
    hexed = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return rows.join(named, "fp").select(F.col("key").alias(key), hexed.alias("fingerprint"), "component_id")


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` without its near duplicates: exactly one row of each group stays, one with the smallest key.

    Rows are told apart by a number of their own, so keys may repeat or be NULL. A row without a key
    stays only where no row of its group has one.
    """
    # The numbers hold only for one reading of the rows, so they are written down with them.
    row, fp = free_name(docs, "row"), free_name(docs, "fp")
    rows = settled(docs.withColumns({row: F.monotonically_increasing_id(), fp: fingerprint(F.col(text), shingle_words)}))
    order = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), F.col(row).alias("row"))
    linked = _linked(rows.select(F.col(fp).alias("fp"), order.alias("first")), max_bits)
    kept = linked.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").drop(row, fp)
