"""Mends the structure of conversations: an optional system turn, then user and assistant turn by turn.

The cheapest edits come from a dynamic programme over the turns. Several lists of edits can cost the
same, so every place in the programme that a cheapest repair can pass is ranked by the edits that follow
it: first by one edit, then by two, four, eight and so on, each rank made of two ranks of half the length.
The ranks pick the alphabetically least list, which is read off through the doubled pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import settled

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: What white space is in a text.
SPACE = " \t\n\v\f\r"
#: States of the grammar: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
#: The state that a user or assistant turn leads to, from each state.
NEXT = (USER, USER, ASSISTANT, USER)
#: States reached by keeping a turn of each role: (state before, initial) -> state.
KEEPS = {(START, "s"): SYSTEM} | {(s, "ua"[NEXT[s] - USER]): NEXT[s] for s in range(STATES)}
#: One letter per turn: its role's initial, in upper case if the text is unfinished; "x" if it has to go.
GONE = "x"
_NEVER = 1 << 60
#: Turns of a conversation whose repair a worker remembers for others of the same shape.
_REMEMBERED = 32
SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _costs(shape: str) -> np.ndarray:
    """(turns + 1, states): the least cost of repairing what follows each turn, from each state."""
    costs = np.empty((len(shape) + 1, STATES), np.int64)
    after = [0, _NEVER, _NEVER, 0]
    for i in range(len(shape), -1, -1):
        if i < len(shape):
            here, turn, extra = [DELETE + c for c in after], shape[i].lower(), UNFINISHED * shape[i].isupper()
            if turn != GONE:
                for s in range(STATES):
                    kept = after[KEEPS[s, turn]] if (s, turn) in KEEPS else _NEVER
                    here[s] = min(here[s], extra + kept, extra + REROLE + after[NEXT[s]])
            after = here
        # An inserted turn leads on within the same place; two of them return to the same state.
        for s in (USER, ASSISTANT, USER, SYSTEM, START):
            after[s] = min(after[s], INSERT + after[NEXT[s]])
        costs[i] = after
    return costs


def _arcs(shape: str, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(from, letter, to) of every edit that a cheapest repair can make; places are numbered turn by turn."""
    place = np.arange(len(shape) + 1)[:, None] * STATES
    state, following = np.arange(STATES), np.array(NEXT)
    turn = np.array(list(shape.lower()), "U1")
    extra = UNFINISHED * np.array([c.isupper() for c in shape], bool)[:, None]
    stays = (turn != GONE)[:, None]
    found = [("I", costs == INSERT + costs[:, following], place + state, place + following)]
    source, target = place[:-1] + state, place[1:]
    found.append(("D", costs[:-1] == DELETE + costs[1:], source, target + state))
    found.append(("R", stays & (costs[:-1] == extra + REROLE + costs[1:, following]), source, target + following))
    for (s, initial), t in KEEPS.items():
        fits = (turn == initial) & (costs[:-1, s] == extra[:, 0] + costs[1:, t])
        found.append(("K", fits, source[:, s], target[:, 0] + t))
    ends = [(np.broadcast_to(a, f.shape)[f], np.full(f.sum(), ord(letter)), np.broadcast_to(b, f.shape)[f]) for letter, f, a, b in found]
    return tuple(np.concatenate(column) for column in zip(*ends, strict=True))


def _least_path(source: np.ndarray, letter: np.ndarray, target: np.ndarray, places: int) -> str:
    """The letters of the alphabetically least path from place 0; no place has two arcs of one letter."""
    def least(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((rank[target], letter, source))
        first = order[np.append(True, source[order][1:] != source[order][:-1])] if len(order) else order
        to, by = np.arange(places), np.zeros(places, np.int64)
        to[source[first]], by[source[first]] = target[first], letter[first]
        return to, by

    to, rank = least(np.zeros(places, np.int64))
    while not np.array_equal(to, to[to]):
        rank = np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1]
        to = to[to]
    to, by = least(rank)
    path = np.zeros(1, np.int64)
    while by[path[-1]]:
        path, to = np.concatenate([path, to[path]]), to[to]
    return by[path[by[path] > 0]].astype(np.uint8).tobytes().decode()


def cheapest_edits(shape: str) -> tuple[int, str]:
    """(cost, edits) of a conversation given as one letter per turn; of equally cheap edits the alphabetically least.

    K keeps a turn, R gives it the other role, D deletes it, I inserts one without text.
    """
    return _short(shape) if len(shape) <= _REMEMBERED else _solved(shape)


def _solved(shape: str) -> tuple[int, str]:
    costs = _costs(shape)
    source, letter, target = _arcs(shape, costs)
    # Once all turns are used, a finished conversation has nothing more to do.
    return int(costs[0, START]), _least_path(source, letter, target, costs.size)


_short = lru_cache(maxsize=200_000)(_solved)


def _planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Faults and cheapest edits of each conversation, from its turns in order."""
    own, shape, counts, turns, before = None, [], {}, [], ""

    def row() -> list:
        faults = [counts.get(f, 0) for f in ("blank", "duplicate", "truncated", "illegal")]
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return [own, gaps, *faults, *cheapest_edits("".join(shape))]

    for batch in batches:
        rows = []
        for key, turn, initial, fault in zip(batch["_key"], batch["_turn"], batch["_initial"], batch["_fault"], strict=True):
            if shape and key != own:
                rows.append(row())
                shape, counts, turns = [], {}, []
            if shape and before + initial not in ("su", "ua", "au"):
                counts["illegal"] = counts.get("illegal", 0) + 1
            own, before = key, initial
            counts[fault] = counts.get(fault, 0) + 1
            if turn == turn:  # not NULL
                turns = [turns[0], int(turn), turns[2] + (turn != turns[1])] if turns else [int(turn), int(turn), 1]
            letter = initial if initial in ("s", "u", "a") else "o"
            shape.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault == "truncated" else letter)
        yield pd.DataFrame(rows, columns=["_key", *SUMMARY])
    if shape:
        yield pd.DataFrame([row()], columns=["_key", *SUMMARY])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns of each conversation after its edits. A row with the edits comes before the turns."""
    own, audit, at, state, place = None, "", 0, START, 0

    def inserted() -> Iterator[list]:
        nonlocal at, state, place
        while at < len(audit) and audit[at] == "I":
            state, at, place = NEXT[state], at + 1, place + 1
            yield [own, place, "user" if state == USER else "assistant", "", "I"]

    for batch in batches:
        rows = []
        for key, edits, role, text in zip(batch["_key"], batch["_audit"], batch["_role"], batch["_text"], strict=True):
            if edits is not None:
                own, audit, at, state, place = key, edits, 0, START, 0
                rows += inserted()
                continue
            step, at = audit[at], at + 1
            if step != "D":
                state = SYSTEM if step == "K" and role[:1] == "s" else NEXT[state]
                place += 1
                rows.append([own, place, role if step == "K" else "user" if state == USER else "assistant", text, step])
            rows += inserted()
        yield pd.DataFrame(rows, columns=["_key", "place", "role", "text", "edit"])


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(turns, summary) of conversations mended at the least cost.

    A turn is blank if its text holds only white space, else a duplicate if an earlier turn has the same role
    and text, else truncated if the text does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are
    deleted; the rest is kept, given the other role or deleted, and turns without text are inserted, so that
    roles read system (optional), then user and assistant in turn. Truncated turns that stay add to the cost.

    ``turns`` has one row per turn that is left, in order: the key, place (from 1), role, text, edit (K, R or I).
    ``summary`` has one row per conversation: the key, gaps (turn numbers missing between its first and last),
    blank, duplicate, truncated, illegal (neighbours whose roles do not follow each other), cost, audit (edits
    in order; of equally cheap ones the alphabetically least).

    Rows are read by turn number, NULL first, then role and text. NULL roles and texts count as ''; rows with a
    NULL key are one conversation. Other columns are left out. Texts pass through a task one by one; of a
    conversation only some bytes a turn are held.
    """
    back = F.col("_key").cast(rows.schema[key].dataType).alias(key)
    plain = rows.select(F.col(key).cast("string").alias("_key"), F.col(turn).cast("long").alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    # Numbers for rows that share a turn number, so that texts need not be sorted again.
    tied = Window.partitionBy("_key", "_turn").orderBy("_role", "_text")
    placed = settled(plain.withColumn("_tie", F.row_number().over(tied)))
    trimmed = F.rtrim(F.col("_text"), F.lit(SPACE))
    same = F.sha2(F.concat(F.octet_length("_role").cast("string"), F.lit(":"), "_role", "_text"), 256)
    flags = placed.select("_key", "_turn", "_tie", F.substring("_role", 1, 1).alias("_initial"), same.alias("_same"), (trimmed == "").alias("_blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("_cut"))
    order = [F.asc_nulls_first("_turn"), F.col("_tie")]
    again = F.row_number().over(Window.partitionBy("_key", "_same").orderBy(*order)) > 1
    fault = F.when(F.col("_blank"), "blank").when(again, "duplicate").when(F.col("_cut"), "truncated").otherwise("none")
    ready = flags.select("_key", "_turn", "_tie", "_initial", fault.alias("_fault")).repartition("_key").sortWithinPartitions("_key", *order)
    summary = settled(ready.mapInPandas(_planned, "_key string, " + ", ".join(f"{n} long" for n in SUMMARY[:-1]) + ", audit string"))
    edits = summary.select("_key", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_turn"), F.lit(0).alias("_tie"), F.col("audit").alias("_audit"), F.lit(None).cast("string").alias("_role"), F.lit(None).cast("string").alias("_text"))
    texts = placed.select("_key", F.lit(1).alias("_kind"), "_turn", "_tie", F.lit(None).cast("string").alias("_audit"), "_role", "_text")
    both = edits.unionByName(texts).repartition("_key").sortWithinPartitions("_key", "_kind", *order)
    turns = both.mapInPandas(_edited, "_key string, place long, role string, text string, edit string")
    return turns.select(back, "place", "role", "text", "edit"), summary.select(back, *SUMMARY)


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns, sha256) of each conversation of ``turns``, as ``repair_conversations`` returns them: the
    hash of its ``role:text`` parts joined by line breaks. Takes the turns in the order they have."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, count, state = None, 0, None
        for batch in batches:
            rows = []
            for name, place, role, text in zip(batch["_key"], batch["place"], batch["role"], batch["text"], strict=True):
                if place == 1:
                    if state:
                        rows.append([own, count, state.hexdigest()])
                    own, state = name, hashlib.sha256()
                else:
                    state.update(b"\n")
                count = place
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(rows, columns=["_key", "turns", "sha256"])
        if state:
            yield pd.DataFrame([[own, count, state.hexdigest()]], columns=["_key", "turns", "sha256"])

    named = turns.select(F.col(key).cast("string").alias("_key"), "place", "role", "text")
    found = named.mapInPandas(hashed, "_key string, turns long, sha256 string")
    return found.select(F.col("_key").cast(turns.schema[key].dataType).alias(key), "turns", "sha256")
