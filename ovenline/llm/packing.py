"""Packing documents into training windows with next to no padding.

Each task packs its documents in blocks. Full windows are cut off first, which
leaves one rest below the window length per document. Pairs and triples of
rest lengths that fill a window exactly are enumerated, and a non-negative
least squares fit finds how often to use each so that together they use up the
histogram of rests. The counts are rounded, the largest first, and laid out, and
what is left is fitted again until no combination fills a window; the few rests that remain
are packed one after the other and cut at the window end. The last window of a
block is split into sequences whose lengths are powers of two.

Blocks hold a bounded number of tokens, so memory does not grow with the input
and no shuffle is needed: a third of all documents with one length spread over
tasks like any others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenline.llm.texts import slices
from ovenline.llm.token_counts import LONGEST_REMEMBERED, byte_letters

ID_BYTES = 4
REMEMBERED = 400_000
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, remembering words already encoded.

    Only for byte-level BPE tokenizers that ignore case and drop white space
    before splitting, where every word is encoded on its own. Words of Latin
    letters with closing punctuation need no normalizing and go straight to the
    merges; the tokenizer encodes all others.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        if self.encode(["Aé  b,\n"]) != [b"".join(map(self.pretoken, ["Aé", "b", ","]))]:
            raise ValueError("the tokenizer does not encode words on their own, whatever their case")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in found]

    def pretoken(self, text: str) -> bytes:
        letters = "".join(map(self.letters.__getitem__, text.lower().encode()))
        return b"".join(token.id.to_bytes(ID_BYTES, "little") for token in self.model.tokenize(letters))

    def learn(self, words: Iterable[bytes]) -> None:
        others = []
        for word in words:
            if plain := PLAIN_WORD.fullmatch(word.decode()):
                self.known[word] = b"".join(self.pretoken(part) for part in plain.groups() if part)
            else:
                others.append(word)
        self.known.update(zip(others, self.encode([word.decode() for word in others])))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.encode().split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split) - self.known.keys()
        self.learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def combinations(lengths: np.ndarray, window: int, most: int) -> np.ndarray:
    """About ``most`` triples of the given lengths that sum to ``window``; pairs have a zero.

    All pairs come first. Every length leads an equal number of triples, with second lengths spread over all that fit.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    partner = window - lengths
    pairs = lengths[(lengths <= partner) & present[partner]]
    found = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], 1)]
    leads, third = lengths[3 * lengths <= window], window - lengths
    fits = (lengths >= leads[:, None]) & (2 * lengths <= window - leads[:, None])
    lead, second = np.nonzero(fits & present[np.maximum(third - leads[:, None], 0)])
    counts = np.bincount(lead, minlength=len(leads))
    place = np.arange(len(lead)) - (np.cumsum(counts) - counts)[lead]
    each = max(1, most // len(lengths))
    step = np.maximum(1, counts // each)[lead]
    taken = (place % step == 0) & (place < each * step)
    first, second = leads[lead[taken]], lengths[second[taken]]
    return np.concatenate([*found, np.stack([first, second, window - first - second], 1)])


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern to use up the histogram.

    Multiplicative updates keep the counts non-negative; length zero is free.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0.0
    counts = np.ones(len(patterns))
    target = wanted[patterns].sum(1)
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(counts, patterns.shape[1]), len(histogram))
        used[0] = 0.0
        counts *= target / np.maximum(used[patterns].sum(1), 1e-9)
    return counts


def powers_of_two(length: int) -> list[int]:
    """The length as a sum of falling powers of two."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


def plan(lengths: Iterable[int], window: int, most_patterns: int = 4096) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of the documents once.

    All sequences are ``window`` long, but for the last few, whose lengths are
    powers of two.
    """
    by_rest: dict[int, list[tuple[int, int, int]]] = {}
    for document, length in enumerate(lengths):
        full = length - length % window
        for start in range(0, full, window):
            yield [(document, start, window)]
        if length > full:
            by_rest.setdefault(length - full, []).append((document, full, length - full))
    if not by_rest:
        return
    placed = True
    while placed:
        placed = False
        histogram = np.zeros(window + 1, np.int64)
        histogram[list(by_rest)] = [len(pieces) for pieces in by_rest.values()]
        present = np.flatnonzero(histogram)
        patterns = combinations(present, window, most_patterns) if len(present) else np.empty((0, 3), int)
        if not len(patterns):
            break
        counts = fit_counts(patterns, histogram)
        for at in np.argsort(-counts, kind="stable"):
            parts = [int(length) for length in patterns[at] if length]
            for _ in range(max(1, round(counts[at]))):  # fractions round up while there are rests
                if any(len(by_rest[part]) < parts.count(part) for part in parts):
                    break
                yield [by_rest[part].pop() for part in parts]
                placed = True
    left = [piece for rest in sorted(by_rest, reverse=True) for piece in by_rest[rest]]
    total = sum(length for _, _, length in left)
    sizes = iter([window] * (total // window) + powers_of_two(total % window))
    sequence, room = [], next(sizes, 0)
    for document, start, length in left:
        while length:
            taken = min(length, room)
            sequence.append((document, start, taken))
            start, length, room = start + taken, length - taken, room - taken
            if not room:
                yield sequence
                sequence, room = [], next(sizes, 0)


PACKED = pa.schema([
    ("row", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def pack_block(documents: list[bytes], window: int, first_sequence: int) -> tuple[list[tuple], int]:
    """Rows of one packed block and the next free sequence number."""
    rows, sequence = [], first_sequence
    for pieces in plan((len(ids) // ID_BYTES for ids in documents), window):
        offset = 0
        for document, start, length in pieces:
            ids = documents[document]
            cut = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            rows.append((document, start, length, cut, len(ids) // ID_BYTES, sequence, offset))
            offset += length
        sequence += 1
    return rows, sequence


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[list[str]], Iterable[bytes]],
    end_id: int,
    window: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 4_000_000,
    group_column: str | None = None,
) -> DataFrame:
    """One row per piece of a document: where it is cut, its ids and where it lies in which sequence.

    With ``group_column``, no sequence holds documents that differ in it.

    ``encoder`` turns texts into little-endian 32-bit ids; ``end_id`` closes each
    document, so a null or empty text takes one token. Repeated rows are packed
    each on its own. Sequence numbers are unique over all tasks.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        names: list[pa.Array] = []
        block: list[bytes] = []
        size, group = 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, block, size
            if block:
                rows, sequence = pack_block(block, window, sequence)
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), PACKED)]
                ids = pa.concat_arrays(names).take(columns[0])
                yield pa.RecordBatch.from_arrays([ids, *columns[1:]], [id_column, *PACKED.names[1:]])
            names, block, size = [], [], 0

        for batch in batches:
            start = 0
            groups = batch.column(2).to_pylist()
            for texts in slices(batch.column(1)):
                for at, ids in enumerate(encoder(texts), start):
                    if groups[at] != group:
                        yield from flush()
                        group = groups[at]
                    names.append(batch.column(0).slice(at, 1))
                    block.append(ids + end)
                    size += len(block[-1]) // ID_BYTES
                    if size >= block_tokens:
                        yield from flush()
                start += len(texts)
        yield from flush()

    schema = (
        f"`{id_column}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    group = F.lit(None) if group_column is None else F.col(group_column)
    rows = docs.select(id_column, F.col(text_column), group.cast("string").alias("group"))
    return (rows if group_column is None else rows.sortWithinPartitions("group")).mapInArrow(pack, schema)
