"""Exact token counts of byte-level BPE tokenizers at every prefix of a text.

A BPE encoding is right exactly when each neighbouring pair of its tokens is
what the tokenizer makes of that pair alone. So the encoding of a prefix ends
in the one token that is compatible with the encoding of what stands before
it, and dynamic programming over the prefixes finds it from the shorter ones.
The table answers how many tokens any prefix takes and where to cut a text for
a budget, without encoding it again.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenline.llm.texts import text_function

#: The split pattern that byte-level tokenizers apply before merging.
PRETOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Between two words, a single space or line feed always begins a new pretoken.
LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
SPACE = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 400_000
#: Longer texts are not remembered, so a memo takes some tens of megabytes at most.
LONGEST_REMEMBERED = 64


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class Memo(dict):
    """Remembers the results of a function of short texts, starting anew when full."""

    def __init__(self, function: Callable[[str], int], most: int = REMEMBERED):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, text: str) -> int:
        if len(text) > LONGEST_REMEMBERED:
            return self.function(text)
        if len(self) >= self.most:
            self.clear()
        result = self[text] = self.function(text)
        return result


class PrefixCounter:
    """Token counts of every prefix under the byte-level BPE tokenizer of a ``tokenizer.json`` text."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or tokenizer["normalizer"]:
            raise ValueError("prefix counts need a byte-level BPE tokenizer without a normalizer")
        self.found = ahocorasick.Automaton()
        for token in model["vocab"]:
            self.found.add_word(token, (len(token), token))
        self.found.make_automaton()
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.letters = byte_letters()
        special = [token["content"] for token in tokenizer["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.followers: dict[str, dict[str, bool]] = defaultdict(dict)
        self.remembered = 0
        self.pretoken = Memo(lambda text: self.prefix_counts(text)[-1])
        self.bare = Memo(self.stretch)
        self.spaced = Memo(lambda word: self.stretch(" " + word))

    def merged(self, letters: str) -> list[str]:
        """The tokens of one pretoken by applying the merges in order of rank."""
        parts = list(letters)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 40), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def prefix_counts(self, pretoken: str) -> list[int]:
        """Token counts of the prefixes of a pretoken, byte by byte, from the empty one to the whole.

        ``followers`` remembers, for the last token of a prefix (``""`` at the
        start), which tokens may stand behind it in an encoding.
        """
        letters = "".join(map(self.letters.__getitem__, pretoken.encode()))
        if self.remembered > 4 * REMEMBERED:
            self.followers.clear()
            self.remembered = 0
        counts: list[int] = [0] + [-1] * len(letters)
        last = [""] * len(counts)
        for end, (size, token) in self.found.iter(letters):
            if counts[end + 1] < 0:
                start = end + 1 - size
                before = last[start]
                fits = self.followers[before].get(token)
                if fits is None:
                    fits = self.merged(before + token) == ([before, token] if before else [token])
                    self.followers[before][token] = fits
                    self.remembered += 1
                if fits:
                    counts[end + 1] = counts[start] + 1
                    last[end + 1] = token
        return counts

    def stretch(self, text: str) -> int:
        """Tokens of any text, pretoken by pretoken; a special token counts one."""
        total = start = 0
        for mark in self.special.finditer(text) if self.special else ():
            total += 1 + sum(map(self.pretoken.__getitem__, PRETOKENS.findall(text[start : mark.start()])))
            start = mark.end()
        return total + sum(map(self.pretoken.__getitem__, PRETOKENS.findall(text[start:])))

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        lines = LINE_BREAK.split(text)
        total = (len(lines) - 1) * self.bare["\n"]
        for line in lines:
            first, *others = SPACE.split(line)
            total += self.bare[first] + sum(map(self.spaced.__getitem__, others))
        return total

    def table(self, text: str) -> tuple[list[int], list[int]]:
        """Ends of the words in the text and the token count of the text up to each."""
        ends, counts = [0], [0]
        for i, line in enumerate(LINE_BREAK.split(text)):
            first, *others = SPACE.split(line)
            if i:
                ends.append(1)
                counts.append(self.bare["\n"])
            ends += [len(first), *(len(word) + 1 for word in others)]
            counts += [self.bare[first], *map(self.spaced.__getitem__, others)]
        return list(accumulate(ends)), list(accumulate(counts))

    def fitting_prefix(self, text: str, budget: int) -> int:
        """Length of the longest prefix within ``budget`` tokens, cut at words, and inside the first word that is too long.

        There it ends with the last pretoken, or whole character of one, that still fits.
        """
        ends, counts = self.table(text)
        at = bisect_right(counts, budget) - 1
        if at:
            return ends[at]
        end = left = 0
        for part in PRETOKENS.findall(text[: ends[1]] if len(ends) > 1 else text):
            own = self.prefix_counts(part)
            if left + own[-1] <= budget:
                end, left = end + len(part), left + own[-1]
                continue
            sizes = accumulate(len(letter.encode()) for letter in part)
            return end + max((i for i, size in enumerate(sizes, 1) if 0 <= own[size] <= budget - left), default=0)
        return end


@lru_cache(maxsize=2)
def counter(definition: str) -> PrefixCounter:
    """One counter for a worker process, which keeps the words it has seen."""
    return PrefixCounter(definition)


def token_count(definition: str):
    """Column function: tokens of a text, without added begin or end tokens; null counts as empty.

    ``definition`` is the content of a byte-level ``tokenizer.json``.
    """
    return text_function(
        lambda texts: pa.array([counter(definition).count(text) for text in texts], pa.int64()), "long"
    )


def budget_prefix(definition: str, budget: int):
    """Column function: characters of the longest prefix of whole words within ``budget`` tokens."""
    return text_function(
        lambda texts: pa.array([counter(definition).fitting_prefix(text, budget) for text in texts], pa.int64()),
        "long",
    )


def text_bytes(text: Column) -> Column:
    """UTF-8 length of a text; null counts as empty."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long")
