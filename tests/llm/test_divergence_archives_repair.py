"""Source divergence, web archives and conversation repair against plain recounts, round trips and exhaustive search."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockyard.llm import source_divergence as divergence
from stockyard.llm.archives import read_archives, with_payloads, write_archives
from stockyard.llm.conversation_repair import SUMMARY, cheapest_edits, conversation_digests, repair_conversations
from stockyard.llm.queries import source_word_use
from stockyard.llm.source_divergence import source_divergence
from stockyard.session import fresh_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def _recounted(rows, min_texts, top):
    """The result worked out word by word."""
    rows = [((lang or ""), (source or ""), TERM.findall((text or "").translate(UPPER))) for lang, source, text in rows]
    found = set()
    for lang in {r[0] for r in rows}:
        texts = Counter(t for own, _, words in rows if own == lang for t in set(words))
        kept = sorted(t for t, n in texts.items() if n >= min_texts)
        counts = {s: Counter() for own, s, _ in rows if own == lang}
        for own, s, words in rows:
            if own == lang:
                counts[s].update(w for w in words if w in set(kept))

        def share(column, term):
            return 1 + 10**9 * (column[term] + 2) // (sum(column.values()) + 2 * len(kept))

        whole = sum(counts.values(), Counter())
        for s, column in counts.items():
            pairs = [(-sum((share(column, t) - share(o, t)) ** 2 // (share(column, t) + share(o, t)) for t in kept), name) for name, o in counts.items() if name != s]
            over = [(-((share(column, t) - share(whole, t)) ** 2 // (share(column, t) + share(whole, t))), t) for t in kept if column[t] and share(column, t) > share(whole, t)]
            for part, items in (("pair", pairs), ("term", over)):
                ranked = sorted(items, key=lambda i: (i[0], i[1].encode()))
                found |= {(lang, s, part, item, -v, r) for r, (v, item) in enumerate(ranked, start=1) if part == "pair" or r <= top}
    return found


def _texts(rng, count):
    words = [a + b for a in ("ka", "Lo", "mi", "né", "öß") for b in ("ra", "TU", "vi", "x", "日本")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "d", None, ""]), " ".join(rng.choices(words[: rng.randint(3, 25)], k=rng.randint(0, 60)))) for _ in range(count)]
    # A language without words kept, an only source, no text, punctuation between letters, repeated rows.
    return rows + [("xx", "a", "once"), ("xx", "b", None), ("solo", "a", ""), ("en", "quiet", None), ("en", "a", "ka-ra,ka1ra`Ka"), ("en", "a", "kara")] + rows[:5]


@pytest.mark.parametrize("block", [16_384, 4])
def test_divergence_equals_a_word_by_word_count(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rows = _texts(random.Random(5), 300)
    frame = spark.createDataFrame([(*r, "old") for r in rows], "lang string, source string, text string, term string")
    got = source_divergence(frame, min_texts=8, top=3).collect()
    assert {tuple(r) for r in got} == _recounted(rows, 8, 3) and len(got) == len(_recounted(rows, 8, 3))


def test_divergence_of_nothing_is_nothing(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_divergence_over_stored_documents(spark, sf_small):
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    assert {tuple(r) for r in source_word_use(spark, sf_small).collect()} == _recounted(rows, 10, 10)


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE", 7)
    text = "One two,THREE four-five  sixsevenei ght " * 5
    assert [w for part in divergence._words(text.encode()) for w in part] == [w.encode() for w in TERM.findall(text.translate(UPPER))]


def test_runs_and_their_intersections_rebuild_the_columns():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 3, (2, 30))
        cut = []
        for column in (a, b):
            at = np.flatnonzero(column)
            starts, values = divergence.runs(at, column[at], len(column))
            assert np.array_equal(np.repeat(values, np.diff(np.append(starts, 30))), column) and (np.diff(values) != 0).all()
            cut.append((starts, values))
        _, lengths, i, j = divergence.intersected(cut[0][0], cut[1][0], 30)
        assert np.array_equal(np.repeat(cut[0][1][i], lengths), a) and np.array_equal(np.repeat(cut[1][1][j], lengths), b)


def test_shares_are_exact_for_large_counts():
    counts = [0, 7, 10**14, 3 * 10**14]
    exact = [1 + 10**9 * (c + 2) // (5 * 10**14 + 2 * 10**6) for c in counts]
    assert divergence.shares(np.array(counts), 5 * 10**14, 10**6).tolist() == exact


PAGES = "page_id long, url string, html string, payload string"


def test_archives_give_back_every_payload(spark):
    # Made-up pages: copies of one long page, near copies, short copies, line breaks and archive headers inside texts.
    long = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "x" * 1200
    rows = [(i, f"http://e.org/{i}?a: b", long) for i in range(40)] + [(50, "u", long + " "), (51, "v\r\nWARC-Type: revisit", long + " "), (60, None, None), (61, "", ""), (62, "s", "short"), (63, "s", "short")]
    rows += [(70 + i, "u", f"{i % 7}" * 1000) for i in range(20)] + [(None, "n", long), (39, "again", long)]
    path = write_archives(spark.createDataFrame([(*r, "old") for r in rows], PAGES), fresh_dir(spark, "archives"))
    records = read_archives(spark, path)
    back = with_payloads(records).collect()
    assert Counter((r.key, r.payload_bytes, bytes(r.payload)) for r in back) == Counter((None if k is None else str(k), len((h or "").encode()), (h or "").encode()) for k, _, h in rows)
    groups = {}
    for key, _, html in rows:
        groups[html or ""] = max(groups.get(html or "", -1), -1 if key is None else key)
    for r in records.collect():
        html = bytes(next(b.payload for b in back if b.key == r.key)).decode()
        original = str(groups[html])
        revisit = r.payload_bytes >= 1000 and r.key != original
        assert (r.record_type, r.refers_to, r.payload is None) == (("revisit", original, True) if revisit else ("response", None, False))
        assert r.payload_digest == hashlib.sha1(html.encode()).hexdigest()


def test_an_archive_of_no_pages_has_no_records(spark):
    path = write_archives(spark.createDataFrame([], PAGES), fresh_dir(spark, "archives"))
    assert read_archives(spark, path).count() == 0


def _searched(shape):
    """The least (cost, edits) of all edits with at most two insertions between turns."""
    legal, best = re.compile("(s?(ua)+)?"), None
    inserts = [""] + ["".join(p) for n in (1, 2) for p in itertools.product("ua", repeat=n)]

    def extend(i, roles, cost, edits):
        nonlocal best
        for added in inserts:
            grown, paid, marks = roles + added, cost + 3 * len(added), edits + "I" * len(added)
            if i == len(shape):
                if legal.fullmatch(grown):
                    best = min(best or (paid, marks), (paid, marks))
                continue
            turn, extra = shape[i].lower(), 3 * shape[i].isupper()
            extend(i + 1, grown, paid + 4, marks + "D")
            if turn != "x":
                extend(i + 1, grown + turn, paid + extra, marks + "K")
                for role in "ua":
                    extend(i + 1, grown + role, paid + extra + 3, marks + "R")

    extend(0, "", 0, "")
    return best


def test_edits_are_the_least_of_all():
    for size in range(3):
        for shape in itertools.product("suaoSUAx", repeat=size):
            assert cheapest_edits("".join(shape)) == _searched(shape), shape
    rng = random.Random(1)
    for _ in range(12):
        shape = "".join(rng.choices("suaoSUAx", k=3))
        assert cheapest_edits(shape) == _searched(shape), shape


def test_long_conversations_are_repaired_like_their_parts():
    # A finished pair needs no edit, so a long run of them changes nothing of what comes before or after.
    cost, edits = cheapest_edits("ua" * 3000 + "u" + "ua" * 3000)
    short_cost, short = cheapest_edits("ua" * 2 + "u" + "ua" * 2)
    assert cost == short_cost and sorted(edits.replace("K", "")) == sorted(short.replace("K", ""))


def test_conversations_are_mended(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And"),
        (2, None, "user", "Late."), (2, 3, "tool", "42."), (3, 1, None, None), (3, 2, "user", " \t"),
        (None, 1, "user", "No key?"), (None, 2, "assistant", "None."), (5, 1, "system", "Rules."), (5, 2, "user", "x" * 100_000 + "."), (5, 3, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn int, role string, text string, place string")
    turns, summary = repair_conversations(frame)
    assert {r.conv_id: tuple(r)[1:] for r in summary.collect()} == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 0, 0, 0, 1, 3, "KR"), 3: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 0, 0, "KKK"),
    }
    texts = {}
    for r in turns.collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert r.place == len(texts[r.conv_id])
    assert texts[1] == ["user:Hi.", "assistant:Hello!"] and texts[2] == ["user:Late.", "assistant:42."] and 3 not in texts
    assert {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()} == {k: hashlib.sha256("\n".join(t).encode()).hexdigest() for k, t in texts.items()}


def test_no_conversations_need_no_repair(spark):
    turns, summary = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert turns.count() == summary.count() == 0 and summary.columns == ["conv_id", *SUMMARY]
