"""Chat transcripts in canonical turns, with speakers recovered by a hidden Markov model.

Every line of a transcript is an observation: the speaker marker it carries, if any, and the form of
its text. The hidden states are the roles. How roles follow each other and how each writes is
counted over all lines whose speaker is marked; Viterbi's algorithm then finds the likeliest roles
for every line. A transcript may be too long for one task: rows are dealt out by range, each task
sums up the stretch it holds of a transcript that goes on elsewhere, and the few sums are joined
before the tasks decide their lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import settled

ROLES = ("system", "user", "assistant", "tool")
#: What speakers are called in transcripts.
NAMES = {
    "system": ("system", "sys", "instructions", "developer"),
    "user": ("user", "human", "prompter", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "gpt", "model", "agent", "answer", "a"),
    "tool": ("tool", "function", "observation", "ipython"),
}
_ROLE_OF = {name: ROLES.index(role) for role, names in NAMES.items() for name in names}
_ANY_NAME = "(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + ")"
#: A name set off as chat templates do it, alone on its line or before the text.
_TEMPLATE = re.compile(
    r"^\s*(?:<\|(?:im_start\||start_header_id\|)?>?|#{1,4}\s|\*{1,2}|\[|<)\s*" + _ANY_NAME + r"(?:\s*(?:\|>|<\|end_header_id\|>|\*{0,2}\s*:\s*\*{0,2}|\*{1,2}\s*:|\]\s*:?|>)\s*|\s*$)",
    re.IGNORECASE,
)
#: A name and a colon, which ordinary text can hold as well.
_PLAIN = re.compile(r"^\s*" + _ANY_NAME + r"\s*:\s*", re.IGNORECASE)
#: What could be taken for a marker of ``rendered``.
_FORGED = re.compile(r"<(\\*)\|")
#: Marked lines count this much for their role, against 1 in all for the others.
TRUST = 1000.0
FORMS = 48


def split_markers(lines: list[str]) -> list[tuple[int, str]]:
    """(role number or -1, text without the marker) of each line of a row whose role is not known.

    A name with a colon is a marker where the row begins, or where the row uses such names for several
    roles; otherwise it is text, as is a name alone on a line without template signs.
    """
    plain = [_PLAIN.match(line) for line in lines]
    several = len({_ROLE_OF[m[1].lower()] for m in plain if m}) > 1
    found = [_TEMPLATE.match(line) or (m if several or i == 0 else None) for i, (line, m) in enumerate(zip(lines, plain, strict=True))]
    return [(_ROLE_OF[m[1].lower()], line[m.end() :]) if m else (-1, line) for m, line in zip(found, lines, strict=True)]


def line_form(text: str, first: bool) -> int:
    """Number, under ``FORMS``, of a line's form: first of its row, length, question, list or code."""
    size = min(len(text) // 60, 5)
    kind = 3 if re.match(r"\s*(?:[-*]\s|\d+[.)]\s|```|    |\{)", text) else 2 if text.rstrip().endswith("?") else int(len(text) > 0)
    return (first * 6 + size) * 4 + kind


def _lines(text: str | None, role: str | None) -> list[tuple[int, int, str]]:
    """(marked role or -1, form, text) of each line of a row. All lines of a row with a role are its speaker's."""
    known = _ROLE_OF.get((role or "").strip().lower(), -1)
    lines = (text or "").split("\n")
    marked = [(known, line) for line in lines] if known >= 0 else split_markers(lines)
    return [(speaker, line_form(rest, i == 0), rest) for i, (speaker, rest) in enumerate(marked)]


class RoleModel:
    """Log probabilities of first roles, of roles after roles and of line forms under each role."""

    def __init__(self, follows: np.ndarray, forms: np.ndarray) -> None:
        start = np.array([2.0, 2.0, 0.5, 0.1])
        self.start = np.log(start / start.sum())
        # Speakers mostly keep talking within a row and mostly change between rows.
        within = follows[0] + np.full((4, 4), 0.1) + 20 * np.eye(4)
        between = follows[1] + np.array([[0.1, 4, 1, 0.1], [0.1, 0.5, 4, 0.2], [0.1, 4, 0.5, 0.5], [0.1, 0.5, 4, 0.2]])
        self.follow = np.log(np.stack([m / m.sum(axis=1, keepdims=True) for m in (within, between)]))
        forms = forms + 0.5
        self.form = np.log(forms / forms.sum(axis=1, keepdims=True))

    def line(self, marked: int, form: int) -> np.ndarray:
        scores = self.form[:, form].copy()
        if marked >= 0:
            scores[marked] += np.log(TRUST)
        return scores

    def stretch(self, lines: list[tuple[int, int, bool]], best: np.ndarray | None) -> np.ndarray:
        """Best scores of each role at the end of these lines, a row for each row of ``best``, the
        scores just before them; None where the transcript starts here."""
        for marked, form, new in lines:
            best = (self.start[None] if best is None else (best[:, :, None] + self.follow[int(new)]).max(axis=1)) + self.line(marked, form)
        return best

    def roles(self, lines: list[tuple[int, int, bool]], before: np.ndarray | None, after: np.ndarray) -> list[int]:
        """Likeliest role of each line (Viterbi). ``before`` are the best scores of each role just
        before them, None at the start of a transcript; ``after`` those of what comes later, by last role."""
        best, back = before, []
        for marked, form, new in lines:
            if best is None:
                best, choice = self.start, np.arange(4)
            else:
                steps = best[:, None] + self.follow[int(new)]
                best, choice = steps.max(axis=0), steps.argmax(axis=0)
            best = best + self.line(marked, form)
            back.append(choice)
        role = int((best + after).argmax())
        out = []
        for choice in reversed(back):
            out.append(role)
            role = int(choice[role])
        return out[::-1]


def rendered(role: str, text: str) -> str:
    """A turn between its markers. Text like a marker gets a backslash more between ``<`` and ``|``, so it cannot pass for one."""
    return f"<|{role}|>\n{_FORGED.sub(r'<\1\\|', text)}\n<|end|>"


def _transcripts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, list]]:
    """(transcript, its rows) in the order of a sorted partition; NULL ids are one transcript."""
    rows = (r for b in batches for r in b.astype(object).where(b.notna(), None).itertuples(index=False))
    for conv, own in groupby(rows, key=lambda r: r.conv or ""):
        yield conv, list(own)


def _observed(rows: list) -> tuple[list[tuple[int, int, bool]], list[tuple[int, str]]]:
    """Observations of all lines of some rows, and for each line its row's number and its text."""
    found, texts = [], []
    for n, row in enumerate(rows):
        for i, (marked, form, text) in enumerate(_lines(row.text, row.role)):
            found.append((marked, form, i == 0))
            texts.append((n, text))
    return found, texts


def train_roles(rows: DataFrame) -> RoleModel:
    """Counts over every line whose speaker is marked, summed in each task and then over all."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        follows, forms = np.zeros((2, 4, 4)), np.zeros((4, FORMS))
        for _, own in _transcripts(batches):
            last = -1
            for marked, form, new in _observed(own)[0]:
                role = marked if marked >= 0 or new else last
                if role >= 0:
                    forms[role, form] += 1
                    if last >= 0:
                        follows[int(new), last, role] += 1
                last = role
        cells = np.concatenate([follows.ravel(), forms.ravel()])
        yield pd.DataFrame({"cell": np.arange(len(cells)), "n": cells})

    cells = np.zeros(32 + 4 * FORMS)
    for row in rows.mapInPandas(counted, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row["cell"]] = row["n"]
    return RoleModel(cells[:32].reshape(2, 4, 4), cells[32:].reshape(4, FORMS))


def format_transcripts(
    transcripts: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conversation, turn, part, role, text, rendered): canonical turns of every row.

    Lines in a row that belong to one speaker make one part, numbered from 0. ``rendered`` is the
    part as ``<|role|>`` on a line of its own, the text and ``<|end|>``. A row with a known role is one part
    and keeps its text as it is. A NULL or unknown role is recovered from speaker markers and the turns around it; a NULL text is an empty line. Rows with equal turns keep the
    order of their text; repeated rows are all kept; NULL turns come first. Other columns are ignored.
    """
    kinds = [transcripts.schema[c].dataType.simpleString() for c in (conversation, turn)]
    rows = transcripts.select(F.col(conversation).alias("id"), F.col(turn).alias("at"), F.col(role).cast("string").alias("role"), F.col(text).alias("text"))
    order = ["id", "at", "text", "place"]
    dealt = rows.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    # Written down, so that a partition holds the same rows each time it is read.
    dealt = settled(dealt.select(F.col("id").cast("string").alias("conv"), F.col("at").cast("string").alias("turn"), "role", "text", F.spark_partition_id().alias("task")))
    model = train_roles(dealt)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first and the last transcript of a partition, which may go on in others."""
        first = last = None
        for conv, own in _transcripts(batches):
            observed = _observed(own)[0]
            last = (own[0].task, conv, model.stretch(observed, np.where(np.eye(4, dtype=bool), 0.0, -np.inf)).ravel().tolist(), model.stretch(observed, None)[0].tolist())
            first = first or last
        if first:
            yield pd.DataFrame([(*first, True), (*last, False)], columns=["task", "conv", "best", "begun", "first"])

    ends = dealt.mapInPandas(summed, "task int, conv string, best array<double>, begun array<double>, first boolean").orderBy("task", F.desc("first")).collect()
    before, after = _joined(ends)

    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, start = [], True
        for conv, own in _transcripts(batches):
            task = own[0].task
            observed, texts = _observed(own)
            later = after.get((task, conv), np.zeros(4))
            roles = model.roles(observed, before.get(task) if start else None, later)
            start = False
            for n, lines in groupby(zip(roles, texts, strict=True), key=lambda x: x[1][0]):
                for part, (said_by, said) in enumerate(groupby(lines, key=lambda x: x[0])):
                    spoken = "\n".join(t for _, (_, t) in said).strip()
                    out.append((own[n].conv, own[n].turn, part, ROLES[said_by], spoken, rendered(ROLES[said_by], spoken)))
            if len(out) > 5000:
                yield _table(out)
                out = []
        yield _table(out)

    turns = dealt.mapInPandas(decided, "conv string, turn string, part int, role string, text string, rendered string")
    keys = [F.col(c).cast(kind).alias(name) for c, kind, name in zip(("conv", "turn"), kinds, (conversation, turn), strict=True)]
    return turns.select(*keys, "part", "role", "text", "rendered")


def _table(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv", "turn", "part", "role", "text", "rendered"], dtype=object)


def _joined(ends: list) -> tuple[dict[int, np.ndarray], dict[tuple[int, str], np.ndarray]]:
    """Scores before each task's first transcript that began earlier, and after each task's last one that goes on.

    ``ends`` has two rows for each task, so its size follows the number of tasks, not of rows.
    """
    tasks = [(ends[i], ends[i + 1]) for i in range(0, len(ends), 2)]
    if not tasks:
        return {}, {}
    before: dict[int, np.ndarray] = {}
    after: dict[tuple[int, str], np.ndarray] = {}
    state = None
    for (first, last), follower in zip(tasks, [*tasks[1:], None], strict=True):
        whole = first["conv"] == last["conv"]
        if state is not None:
            before[first["task"]] = state
        if whole and state is not None:
            state = (state[:, None] + np.array(last["best"]).reshape(4, 4)).max(axis=0)
        else:
            state = np.array(last["begun"])
        if follower is None or follower[0]["conv"] != last["conv"]:
            state = None
    later = np.zeros(4)
    for (first, last), previous in zip(reversed(tasks), [*reversed(tasks[:-1]), None], strict=True):
        if previous is None or previous[1]["conv"] != first["conv"]:
            later = np.zeros(4)
            continue
        later = (np.array(first["best"]).reshape(4, 4) + (later if first["conv"] == last["conv"] else 0)).max(axis=1)
        after[previous[1]["task"], previous[1]["conv"]] = later
    return before, after
