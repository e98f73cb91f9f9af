"""SentencePiece encoding and decoding in one pass over an Aho-Corasick automaton.

The automaton holds all pieces of a model. While it reads a text, the output
links of each position name the pieces that end there, and each is tried on the
best path to the place where it begins. In unigram models the path with the
largest sum of scores wins. In BPE models a piece may only follow another if
merging would keep the two apart, which leaves exactly one path, the one that
merging the whole text arrives at. Letters without a piece become byte pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ovenline.llm.texts import text_function
from ovenline.llm.token_counts import Memo

GAP = "▁"
BPE = 2


def model_fields(message: bytes) -> Iterable[tuple[int, int | bytes]]:
    """(field number, value) pairs of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield tag >> 3, message[at : at + size]
            at += size


def alphabets(pieces: Iterable[str]) -> list[str]:
    """Groups of letters that occur together in pieces; no piece holds letters of two groups."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        letters = set(piece) - {GAP}
        if not letters <= group.get(piece[-1], set()):
            joined = letters.union(*(group.get(letter, ()) for letter in letters))
            group |= dict.fromkeys(joined, joined)
    return ["".join(sorted(letters)) for letters in {id(letters): letters for letters in group.values()}.values()]


def stretches(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a normalized text only where no piece can reach across."""
    joined = [re.escape(letters) for letters in alphabets(pieces) if len(letters) > 1]
    kinds = [*(f"[{letters}]" for letters in joined), f"[^{GAP}{''.join(joined)}]"]
    return re.compile("|".join(f"{GAP}*{kind}+" for kind in kinds) + f"|{GAP}+")


class Followers(dict):
    """For every piece, whether it may stand behind one certain piece (``""`` at the start of a text)."""

    def __init__(self, before: str, fits: Callable[[str, str], bool]):
        super().__init__()
        self.before, self.fits = before, fits

    def __missing__(self, piece: str) -> bool:
        fits = self[piece] = self.fits(self.before, piece)
        return fits


class PieceCoder:
    """Encodes and decodes texts with the pieces of a SentencePiece model file's content."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        trainer = dict(model_fields(dict(model_fields(model))[2]))
        self.merging = trainer.get(3, 1) == BPE
        size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        self.bytes = {self.pieces[i]: i for i in range(size) if self.library.is_byte(i)}
        self.byte_ids = [self.bytes.get(f"<0x{byte:02X}>", self.library.unk_id()) for byte in range(256)]
        self.plain = [piece.replace(GAP, " ").encode() for piece in self.pieces]
        for name, i in self.bytes.items():
            self.plain[i] = bytes([int(name[3:5], 16)])
        self.ids, self.scores, self.found = {}, {}, ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, self.library.get_score(i)
        self.start = Followers("", self.follows)
        for piece, score in self.scores.items():
            self.found.add_word(piece, (len(piece), piece, score, Followers(piece, self.follows)))
        self.found.make_automaton()
        by_word = not any(GAP in piece.lstrip(GAP) for piece in self.ids)
        self.stretches = stretches(self.ids) if by_word else None
        self.known = Memo(self.encode_stretch)

    def merged(self, text: str) -> list[str]:
        """The pieces of a text by merging its letters, the best scored piece first."""
        parts = list(text)
        while len(parts) > 1:
            made = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = max(range(len(made)), key=made.__getitem__)
            if made[at] == -np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        return not self.merging or self.merged(before + piece) == ([before, piece] if before else [piece])

    def encode_stretch(self, text: str) -> bytes:
        """Ids of a normalized text as little-endian 32-bit bytes."""
        best = [0.0] + [-np.inf] * len(text)
        last: list[Followers | None] = [self.start] + [None] * len(text)

        def pass_over(end: int) -> None:
            """Reach a position behind letters without a piece."""
            reached = end
            while last[reached] is None:
                reached -= 1
            for at in range(reached, end):
                best[at + 1], last[at + 1] = best[at], self.start

        for end, (size, piece, score, followers) in self.found.iter(text):
            end += 1
            start = end - size
            if last[start] is None:
                pass_over(start)
            score += best[start]
            if score > best[end] and last[start][piece]:
                best[end], last[end] = score, followers
        if last[-1] is None:
            pass_over(len(text))
        ids, at = [], len(text)
        while at:
            piece = last[at].before
            if piece:
                ids.append(self.ids[piece])
                at -= len(piece)
            else:
                at -= 1
                ids.extend(self.byte_ids[byte] for byte in reversed(text[at].encode()))
        return array("I", ids[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit bytes, without begin and end marks."""
        plain = self.library.normalize(text)
        if self.stretches is None:
            return self.encode_stretch(plain)
        return b"".join(map(self.known.__getitem__, self.stretches.findall(plain)))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; byte pieces that are no UTF-8 become replacement marks."""
        parts = map(self.plain.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_pieces(model: bytes):
    """Column function: piece ids of a text as little-endian 32-bit binary; null and empty texts have none."""
    return text_function(lambda texts: pa.array([coder(model).encode(text) for text in texts], pa.binary()), "binary")


def encode_checked(model: bytes):
    """Column function: struct of the piece ``ids`` of a text and whether it ``decodes_back`` from them."""

    def check(texts: list[str]) -> pa.Array:
        ids = [coder(model).encode(text) for text in texts]
        same = [coder(model).decode(value) == text for value, text in zip(ids, texts)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(same, pa.bool_())], ["ids", "decodes_back"])

    return text_function(check, "struct<ids: binary, decodes_back: boolean>")


def decode_pieces(model: bytes):
    """Column function: the text of a binary column of piece ids; null gives the empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([coder(model).decode(value.as_py()) for value in pc.fill_null(ids, b"")], pa.string())

    return decode
