"""Exact token counts of every prefix of a text, so that length and truncation questions need no second encoding.

Byte-pair encoding has a prefix property: the tokens of a prefix are the tokens of a shorter prefix
plus one last token, and that last token is the only one that stays apart from the token before it.
So the count at each prefix follows from the counts before it. White space always separates words,
so words are counted once each and their counts are reused.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm.common import spread

#: Runs without Unicode white space.
CHUNK = re.compile(r"[^\t-\r \x85\xa0  -     　]+")
#: Texts of printable ASCII and Western European letters, which are split without the tokenizer's help.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
#: How the tokenizer splits them, once in lower case.
PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")
#: Entries a worker keeps per table before it starts the table afresh.
REMEMBERED = 400_000
#: Pairs of tokens a worker keeps. They come up again in new words, so there is room for more of them.
PAIRS = 3_000_000
#: Longer prefixes are counted but not remembered.
SHARED_PREFIX = 6
END = "</w>"


class PrefixCounter:
    """Prefix token counts for a word-level BPE tokenizer whose last symbol carries a word end."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        if model.get("end_of_word_suffix") != END:
            raise ValueError(f"the tokenizer must mark word ends with {END}")
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        #: All tokens, read from their last character to their first. Under "" a node has the token that
        #: begins there and the one that also ends its word.
        self.backwards: dict = {}
        for token in model["vocab"]:
            plain, node = token.removesuffix(END), self.backwards
            for character in reversed(plain):
                node = node.setdefault(character, {})
            node.setdefault("", [None, None])[token != plain] = token
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        #: Whether a token stays apart from the one before it, by the one before.
        self.apart: dict[str, dict[str, bool]] = {}
        self.tested = 0
        #: What was counted up to the end of each short prefix.
        self.prefixes: dict[str, tuple[tuple[int, str, int], ...]] = {"": ((0, "", 0),)}
        #: The byte symbols of each non-ASCII letter of plain texts.
        self.letters = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self.words: dict[str, tuple[int, bytes]] = {}
        self.chunks: dict[str, tuple[int, bytes]] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    @staticmethod
    def _symbols(token: str) -> list[str]:
        plain = token.removesuffix(END)
        return [*plain[:-1], plain[-1] + token[len(plain) :]]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Symbols that stand at one edge of a token (0 its start, 1 its end) while it is put together,
        each with the rank of the merge that replaces it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            until = self.ranks[self.parts[token]]
            token = self.parts[token][side]

    def _follows(self, before: str, token: str) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` ('' at the start of a word)."""
        if self.tested > PAIRS:
            self.apart.clear()
            self.tested = 0
        if not before:
            apart = self._merged(self._symbols(token)) == [token]
        elif not self._stands(token):
            apart = False
        else:
            for key, side in ((before, 1), (token, 0)):
                if (key, side) not in self.edges:
                    self.edges[key, side] = self._edge(key, side)
            left, right = self.edges[before, 1], self.edges[token, 0]
            i = j = 0
            apart = True
            while apart:
                (a, a_until), (b, b_until) = left[i], right[j]
                across = self.ranks.get((a, b), float("inf"))
                if across < a_until and across <= b_until and across < float("inf"):
                    apart = False
                elif a_until == b_until == float("inf"):
                    break
                elif a_until <= b_until:
                    i += 1
                else:
                    j += 1
        self.apart.setdefault(before, {})[token] = apart
        self.tested += 1
        return apart

    def _stands(self, token: str) -> bool:
        """Whether the text of ``token`` alone gives that token."""
        known = self.apart.get("", {}).get(token)
        return self._follows("", token) if known is None else known

    def _word(self, word: str) -> list[int]:
        """Tokens of each prefix of a word given in the tokenizer's byte symbols, each taken as a whole word."""
        known = min(len(word), SHARED_PREFIX)
        while (counted := self.prefixes.get(word[:known])) is None:
            known -= 1
        rows = list(counted)
        apart, nothing = self.apart, {}
        for i in range(known + 1, len(word) + 1):
            # Only tokens that end here, the longest last.
            node, at, ending = self.backwards, i, []
            while at and (node := node.get(word[at - 1])):
                at -= 1
                if "" in node:
                    ending.append((at, node[""]))
            count, last, whole = 0, "", 0
            for at, (token, final) in reversed(ending):
                tokens, before, _ = rows[at]
                near = apart.get(before, nothing)
                if token and not last:
                    stays = near.get(token)
                    if self._follows(before, token) if stays is None else stays:
                        count, last = tokens + 1, token
                if final and not whole:
                    stays = near.get(final)
                    if self._follows(before, final) if stays is None else stays:
                        whole = tokens + 1
                if last and whole:
                    break
            rows.append((count, last, whole))
            if i <= SHARED_PREFIX:
                self.prefixes[word[:i]] = tuple(rows)
        return [whole for _, _, whole in rows[1:]]

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _chunk(self, chunk: str) -> tuple[int, bytes]:
        """Tokens of a text without white space, and their change with each character."""
        if self.special and any(s in chunk for s in self.special):
            counts: list[int] = []
            for part in self.split.split(chunk):
                done = counts[-1] if counts else 0
                if part in self.special:
                    counts += [done + self._encoded(part[:i]) for i in range(1, len(part) + 1)]
                elif part:
                    counts += [done + c for c in np.cumsum(np.frombuffer(self._chunk(part)[1], np.int8)).tolist()]
            return counts[-1], np.diff(counts, prepend=0).astype(np.int8).tobytes()
        if PLAIN.fullmatch(chunk):
            words = PLAIN_WORDS.findall(chunk.lower())
            words = [(w, w) for w in words] if chunk.isascii() else [(w.translate(self.letters), w) for w in words]
        else:
            normal = self.tokenizer.normalizer.normalize_str(chunk)
            words = [(s, normal[i:j]) for s, (i, j) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        parts = [self.words.get(symbols) or self._steps(symbols, word) for symbols, word in words]
        return parts[0] if len(parts) == 1 else (sum(n for n, _ in parts), b"".join(s for _, s in parts))

    def _steps(self, symbols: str, word: str) -> tuple[int, bytes]:
        """Tokens of a word, given as byte symbols and as text, and their change with each character."""
        if word[0] == "'":  # a contraction cut short is split differently
            counts = [self._encoded(word[:i]) for i in range(1, len(word) + 1)]
        else:
            counts = self._word(symbols)
            if len(symbols) > len(word):
                ends = accumulate(1 if c < "\x80" else len(c.encode("utf-8", "surrogatepass")) for c in word)
                counts = [counts[e - 1] for e in ends]
        found = self.words[symbols] = counts[-1], bytes([b - a & 255 for a, b in zip([0, *counts], counts, strict=False)])
        return found

    def steps(self, text: str | None) -> tuple[int, bytes]:
        """(tokens, change of the count with each character) of a text.

        Characters are those of the tokenizer's normalised text: words in lower case and NFC, each
        run of white space as one blank. NULL counts as empty.
        """
        for table in (self.chunks, self.words):
            if len(table) > REMEMBERED:
                table.clear()
        if len(self.prefixes) > 2 * REMEMBERED:
            self.prefixes = {"": self.prefixes[""]}
        found, total = [], 0
        for chunk in CHUNK.findall(text or ""):
            known = self.chunks.get(chunk)
            if known is None:
                known = self.chunks[chunk] = self._chunk(chunk)
            total += known[0]
            found.append(known[1])
        joined = b"\0".join(found)
        if text and not CHUNK.match(text):
            joined = b"\0" + joined
        if found and not CHUNK.match(text[-1]):
            joined += b"\0"
        return total, joined


@cache
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def tokens_before(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters of a text with these steps."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_within(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", budget: int = 2048, steps: bool = True) -> DataFrame:
    """``docs`` with n_tokens, fits and, if ``steps``, prefix_steps.

    ``prefix_steps`` holds one signed byte per character of the normalised text, the change of the
    token count; ``tokens_before`` and ``longest_within`` read it. ``fits`` is the length of the
    longest prefix within ``budget`` tokens. NULL and empty texts have no tokens. Columns of the
    same names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    names = ["n_tokens", "fits", *["prefix_steps"] * steps]

    @F.pandas_udf("n_tokens long, fits long" + ", prefix_steps binary" * steps)
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for texts in batches:
            rows = [_counter(definition).steps(t) for t in texts]
            fits = [longest_within(s, budget) if n > budget else len(s) for n, s in rows]
            yield pd.DataFrame({"n_tokens": [n for n, _ in rows], "fits": fits, "prefix_steps": [s for _, s in rows]})[names]

    return spread(docs, counted(text), names)
