"""Best-fit packing of texts into training sequences of several permitted lengths.

Each task packs the rows it reads, a bounded number at a time, so no row is moved and no group can
grow too large. A text longer than the longest sequence is cut into pieces; every byte is placed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths in bytes.
CAPACITIES = (2048, 4096, 8192, 16384)
#: Cost of a sequence beside its length, in bytes.
PER_SEQUENCE = 256
#: Share of a sequence's free space that later texts are expected to fill.
EXPECTED_FILL = 0.98
#: Rows packed together, and bytes where the texts themselves are packed.
ROWS, BYTES = 100_000, 64 << 20


def _capacity_to_open(size: int, waiting: int, capacities: Sequence[int]) -> int:
    """The sequence length with the least cost for a piece, less the worth of the space that ``waiting`` bytes can still fill."""
    worth = EXPECTED_FILL * (1 + PER_SEQUENCE / capacities[-1])
    return min((c for c in capacities if c >= size), key=lambda c: c + PER_SEQUENCE - worth * min(c - size, waiting))


def pack(sizes: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, its capacity, offset in it) for pieces of the given sizes, none above the largest capacity.

    Largest pieces go first, each into the open sequence it fills best; ties go to the one opened
    first. At the end each sequence shrinks to the shortest permitted length that holds its pieces.
    """
    capacities = sorted(capacities)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[tuple[int, int]] = []
    filled: list[int] = []
    opened: list[int] = []
    waiting = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        waiting -= size
        at = bisect_left(free, (size, -1))
        if at < len(free):
            _, chosen = free.pop(at)
        else:
            chosen = len(filled)
            filled.append(0)
            opened.append(_capacity_to_open(size, waiting, capacities))
        sequence[i], offset[i] = chosen, filled[chosen]
        filled[chosen] += size
        if filled[chosen] < opened[chosen]:
            insort(free, (opened[chosen] - filled[chosen], chosen))
    fitting = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)
    return sequence, fitting[sequence], offset


def pack_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", capacities: Sequence[int] = CAPACITIES, contents: bool = False
) -> DataFrame:
    """Where each piece of each text goes: key, first_byte, n_bytes, sequence_id, capacity, sequence_offset.

    Sizes are UTF-8 bytes, as a byte-level model reads them, with one more for the end of the text,
    so NULL and empty texts take one byte. Repeated and NULL keys are packed like any other row.
    sequence_id names a sequence within one result; it depends on how the rows are spread over tasks.
    With ``contents`` a last column, piece, holds the bytes of the piece without the end of the text, so
    that the sequences can be put together from the result alone.
    """
    longest = max(capacities)
    kind = docs.schema[key].dataType.simpleString()

    def packed(rows: pd.DataFrame, block: int) -> pd.DataFrame:
        pieces = -(-rows["size"].to_numpy() // longest)
        row = np.repeat(np.arange(len(rows)), pieces)
        first = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        sizes = np.minimum(rows["size"].to_numpy()[row] - first, longest)
        sequence, capacity, offset = pack(sizes, capacities)
        task = TaskContext.get().partitionId()
        places = pd.DataFrame({"key": rows["key"].to_numpy()[row], "first_byte": first, "n_bytes": sizes, "sequence_id": (task << 40) + (block << 24) + sequence, "capacity": capacity, "sequence_offset": offset})
        if contents:
            texts = rows["bytes"].to_numpy()
            places["piece"] = [bytes(texts[r][a : a + longest]) for r, a in zip(row.tolist(), first.tolist(), strict=True)]
        return places

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, block = [], 0
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS or contents and sum(int(h["size"].sum()) for h in held) >= BYTES:
                yield packed(pd.concat(held, ignore_index=True), block)
                held, block = [], block + 1
        if held:
            yield packed(pd.concat(held, ignore_index=True), block)

    whole = [F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes")] if contents else []
    sizes = docs.select(F.col(key).alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), *whole)
    columns = f"key {kind}, first_byte long, n_bytes long, sequence_id long, capacity long, sequence_offset long" + ", piece binary" * contents
    return sizes.mapInPandas(pack_task, columns).withColumnRenamed("key", key)
