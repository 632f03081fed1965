"""Licence detection in text by ordered signature rules.

``licence_signatures.txt`` holds a rule for each licence's own wording. Rules that follow a scheme,
such as SPDX tags, Creative Commons names and licence page addresses, are built below from the
licence names. A rule runs only on texts that hold its keywords. Where two detections overlap
because one lies inside the other, the one with the higher priority stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.common import spread

#: Phrases whose words must stand side by side, and the label each gives.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Creative Commons licence elements, versions and their names in full.
CC_ELEMENTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_NAMES = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(ative)?s", "nc": "non ?commercial"}

#: Bytes of a word in lower-cased UTF-8: digits, letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)])
_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_EDGES = rb"(?<![0-9a-z\x80-\xff])(?:%s)(?![0-9a-z\x80-\xff])"


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


def _rule(label: str, priority: int, keywords: str, words: str) -> Rule:
    pattern = words.replace("license", "licen[cs]e").encode().replace(b" ?", b"\0?").replace(b" ", _GAP)
    # A phrase in the keywords may be spaced freely in the text, so its words are looked for one by one.
    wanted = tuple(w.replace("license", "licen").encode() for w in keywords.split())
    return Rule(label, priority, wanted, re.compile(_EDGES % pattern.replace(b"\0?", b"(?:" + _GAP + b")?")))


@cache
def signatures() -> tuple[Rule, ...]:
    """All rules, highest priority first and, among equals, the most specific label."""
    rows = [r.split(" | ") for r in files(__package__).joinpath("licence_signatures.txt").read_text("utf-8").splitlines() if r and r[0] != "#"]
    rules = [_rule(label.strip(), int(priority), keywords.strip(), words.strip()) for label, priority, keywords, words in rows]
    for label in sorted({r.label for r in rules}):
        rules.append(_rule(label, 90, "spdx", "spdx license identifier " + re.sub("[^0-9a-z]+", " ", label) + "( only| or later)?"))
        if re.search(r"\d", label):
            rules.append(_rule(label, 80, f"licenses {label.split('-')[0]}", "(opensource|spdx|gnu|apache) org licenses " + re.sub("[^0-9a-z]+", " ", label) + "( html| txt)?"))
    for elements in CC_ELEMENTS:
        spaced, named = elements.replace("-", " "), " ".join(CC_NAMES[e] for e in elements.split("-"))
        rules.append(_rule(f"cc-{elements}", 50 + len(elements), "cc by", f"cc {spaced}"))
        rules.append(_rule(f"cc-{elements}", 50 + len(elements), "creative commons", f"creative commons {named}"))
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            rules.append(_rule(f"cc-{elements}-{version}", 70 + len(elements), "cc by", f"cc {spaced} {number}"))
            rules.append(_rule(f"cc-{elements}-{version}", 70 + len(elements), "creative commons", f"creative commons {named} {number}"))
            rules.append(_rule(f"cc-{elements}-{version}", 80 + len(elements), "creativecommons", f"creativecommons org licenses {spaced} {number}"))
    rules.append(_rule("cc0-1.0", 70, "cc0", "cc0( 1 0)?( universal)?"))
    rules.append(_rule("cc0-1.0", 80, "creativecommons", "creativecommons org publicdomain zero 1 0"))
    return tuple(sorted(rules, key=lambda r: (-r.priority, -len(r.label))))


def detections(lowered: bytes) -> list[tuple[int, int, str, int]]:
    """(start, end, label, priority) of the licence notices in a lower-cased text, by start."""
    # No accepted notice lies inside another, so in order of their starts the ends rise too.
    found: list[tuple[int, int, str, int]] = []
    present: dict[bytes, bool] = {}
    for rule in signatures():
        for word in rule.keywords:
            if word not in present:
                present[word] = word in lowered
            if not present[word]:
                break
        else:
            # Matches of one rule never overlap, so they need no comparison with each other.
            fresh = [m.span() for m in rule.pattern.finditer(lowered)]
            fresh = [span for span in fresh if not _nested(span, found)]
            if fresh:
                found = sorted(found + [(start, end, rule.label, rule.priority) for start, end in fresh])
    return found


def _nested(span: tuple[int, int], found: list[tuple[int, int, str, int]]) -> bool:
    """Whether a span lies inside one of ``found`` or around one; only the nearest on each side can do so."""
    start, end = span
    before, after = bisect_right(found, start, key=_start) - 1, bisect_left(found, start, key=_start)
    return before >= 0 and end <= found[before][1] or after < len(found) and found[after][1] <= end


_start = itemgetter(0)


@cache
def _phrase_patterns() -> list[tuple[bytes, re.Pattern[bytes], str]]:
    # Looking ahead finds places that share words.
    return [(p.split()[-1].encode(), re.compile(rb"(?=" + _EDGES % p.encode().replace(b" ", _GAP) + rb")"), label) for p, label in PHRASES.items()]


def scan(text: str | None) -> tuple:
    """One result row for a text; see ``scan_licences``."""
    lowered = (text or "").encode("utf-8", "surrogatepass").lower()
    inside = WORD_BYTES[np.frombuffer(lowered, np.uint8)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    places, base = [], set()
    for last, pattern, label in _phrase_patterns():
        if last in lowered:
            here = [m.start() for m in pattern.finditer(lowered)]
            places += here
            base |= {label} if here else set()
    notices = detections(lowered)
    word_at = [int(starts[:p].sum()) for p in (min(places), max(places))] if places else [None, None]
    spans = [{"label": label, "first_byte": a, "last_byte": b} for a, b, label, _ in notices]
    score = max([p for *_, p in notices] + [50 if base else 0]) / 100
    return int(starts.sum()), len(places), *word_at, ",".join(sorted(base)), ",".join(sorted(base | {n[2] for n in notices})), min(score, 1.0), spans


COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices array<struct<label: string, first_byte: long, last_byte: long>>"


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licences that each whole text names.

    n_words counts words; n_base the places of the phrases in ``PHRASES``, with first_word and
    last_word the word numbers, from 0, of the first and last place (NULL without any). labels adds
    the signature rules' labels to those of the phrases; notices holds their byte spans in the
    lower-cased text, and score, 0 to 1, the strength of the surest one. NULL counts as an empty
    text. Columns of the same names are replaced.
    """

    @F.pandas_udf(COLUMNS)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")[:8]]
        for texts in batches:
            rows = pd.DataFrame([scan(t) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return spread(docs, scanned(text), [c.split()[0] for c in COLUMNS.split(", ")[:8]])
