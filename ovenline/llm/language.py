"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones. An n-gram's vector
binds those of its letters, each rotated by its place, with elementwise
products, and a text's vector bundles its n-grams by adding them up. Vectors of
different n-grams are nearly orthogonal, so the cosine of two texts tells how
alike their n-gram counts are. A language's prototype bundles the texts known to
be in it, and a text gets the language of the nearest prototype.

The cosine of a text of a few letters is as small as that of unrelated texts, so
it cannot tell whether the language is known at all. The script can: texts
without a letter in the script of any known language are in none of them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.texts import slices, stratified_sample, text_function

UNKNOWN = "und"
WORD_EDGE = ord(" ")
GROUP_CELLS = 2 << 20
#: Text handled at once; every letter takes about a hundred bytes meanwhile.
PART_BYTES = 1 << 19
#: A language is written in the scripts that at least this share of its texts has letters of.
LEAST_SCRIPT_SHARE = 0.1


@lru_cache(maxsize=1 << 14)
def letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, dimensions, np.int8) * 2 - 1


@lru_cache(maxsize=1 << 16)
def script(letter: str) -> str:
    """Script of a letter by the first word of its Unicode name; empty for other characters."""
    return unicodedata.name(letter, "").split(" ")[0] if letter.isalpha() else ""


def padded(text: str) -> str:
    """The text in lower case between two word edges."""
    return f" {text.lower()} "


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all padded texts with one word edge between words, and the text each belongs to."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    seen = np.zeros(0x110000, np.int64)
    seen[codes] = 1
    for code in np.flatnonzero(seen):
        seen[code] = code if chr(code).isalpha() else WORD_EDGE
    codes = seen[codes]
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != WORD_EDGE) | (codes[:-1] != WORD_EDGE) | (owner[1:] != owner[:-1])
    return codes[kept], owner[kept]


def text_vectors(texts: list[str], dimensions: int, size: int) -> np.ndarray:
    """One row per padded text: the bundled vectors of its n-grams; all zero if it has no letters."""
    vectors = np.zeros((len(texts), dimensions), np.float32)
    codes, owner = letters_of(texts)
    count = len(codes) - size + 1
    if count < 1:
        return vectors
    inside = owner[:count] == owner[size - 1 :]
    for step in range(1, size - 1):
        inside &= codes[step : step + count] != WORD_EDGE
    alphabet, place = np.unique(codes, return_inverse=True)
    grams = np.zeros(count, np.int64)
    for step in range(size):
        grams = grams * len(alphabet) + place[step : step + count]
    distinct, gram = np.unique(grams[inside], return_inverse=True)
    owner = owner[:count][inside]
    letters = np.stack([letter_vector(int(code), dimensions) for code in alphabet])
    wide = max(1, GROUP_CELLS // dimensions)
    for low in range(0, len(distinct), wide):
        rest, bound = distinct[low : low + wide], np.int8(1)
        for turn in range(size):
            bound = bound * np.roll(letters, turn, axis=1)[rest % len(alphabet)]
            rest = rest // len(alphabet)
        bound = bound.astype(np.float32)
        tall = max(1, GROUP_CELLS // len(bound))
        for first in range(0, len(texts), tall):
            start, stop = np.searchsorted(owner, [first, first + tall])
            own = gram[start:stop] - low
            near = (own >= 0) & (own < len(bound))
            rows = min(tall, len(texts) - first)
            cells = (owner[start:stop][near] - first) * len(bound) + own[near]
            times = np.bincount(cells, minlength=rows * len(bound)).reshape(rows, len(bound))
            vectors[first : first + rows] += times.astype(np.float32) @ bound
    return vectors


def whole_text_vectors(texts: list[str], dimensions: int, size: int) -> np.ndarray:
    """The bundled n-gram vectors of whole texts; longer texts are bundled from parts, so memory does not grow with them.

    Neighbouring parts share just so many letters that every n-gram lies in exactly one.
    """
    texts = [padded(text) for text in texts]
    vectors = np.zeros((len(texts), dimensions), np.float32)
    short = [i for i, text in enumerate(texts) if len(text) <= PART_BYTES]
    vectors[short] = text_vectors([texts[i] for i in short], dimensions, size)
    for i in set(range(len(texts))) - set(short):
        for start in range(0, len(texts[i]), PART_BYTES):
            vectors[i] += text_vectors([texts[i][start : start + PART_BYTES + size - 1]], dimensions, size)[0]
    return vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Prototype vectors of the known languages, in the order of their names."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    size: int
    scripts: frozenset[str]

    def predict(self, texts: list[str]) -> pa.Array:
        """(language, cosine, known script) of each text; ``und`` and 0 if it has no letters."""
        vectors = whole_text_vectors(texts, self.prototypes.shape[1], self.size)
        likeness = unit(vectors) @ self.prototypes.T
        written = [any(script(letter) in self.scripts for letter in text) for text in texts]
        named = vectors.any(axis=1) & (len(self.languages) > 0)
        best = likeness.argmax(axis=1) if len(self.languages) else np.zeros(len(texts), int)
        languages = [self.languages[i] if known else UNKNOWN for i, known in zip(best, named)]
        scores = np.where(named, np.clip(likeness.max(axis=1, initial=0.0), 0.0, 1.0), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(written, pa.bool_())],
            ["lang", "score", "known_script"],
        )


def train_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    most_per_language: int = 4000,
    dimensions: int = 1024,
    size: int = 3,
) -> LanguageModel:
    """Prototypes from about ``most_per_language`` texts of every language.

    Rows without text or label are left out. The driver receives one vector for
    each language.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull())
    sample = stratified_sample(known, label_column, id_column, most_per_language, "language")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        written: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            labels, start = batch.column(0).to_pylist(), 0
            for texts in slices(batch.column(1), PART_BYTES):
                vectors = unit(whole_text_vectors(texts, dimensions, size))
                own = np.array(labels[start : start + len(texts)], object)
                for label in set(own):
                    sums[label] = sums.get(label, 0) + vectors[own == label].sum(0, dtype=np.float64)
                for label, text in zip(own, texts):  # the empty script counts the texts
                    written.update((label, name) for name in {"", *map(script, set(text))})
                start += len(texts)
        for label, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([label] * dimensions), "script": pa.nulls(dimensions, pa.string()),
                "place": pa.array(np.arange(dimensions)), "value": pa.array(total),
            })
        for (label, name), count in written.items():
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([label]), "script": pa.array([name]), "place": pa.array([-1]), "value": pa.array([float(count)])
            })

    parts = sample.select(label_column, text_column).mapInArrow(bundle, "label string, script string, place long, value double")
    totals = parts.groupBy("label", "script", "place").agg(F.sum("value").alias("value")).toPandas()
    counts = {(row.label, row.script): row.value for row in totals[totals.place < 0].itertuples()}
    scripts = frozenset(
        name for (label, name), count in counts.items() if name and count >= LEAST_SCRIPT_SHARE * counts[label, ""]
    )
    wide = totals[totals.place >= 0].pivot(index="label", columns="place", values="value").sort_index()
    return LanguageModel(tuple(wide.index), unit(wide.to_numpy(np.float32).reshape(-1, dimensions)), size, scripts)


def language(model: LanguageModel):
    """Column function: struct of ``lang``, ``score`` (cosine, 0 to 1) and ``known_script`` of a text.

    Null texts and texts without letters are ``und`` with score 0; equal cosines go to the first
    language by name. A text without any letter in a script of the learned languages still gets the
    nearest of them, and ``known_script`` is false.
    """
    return text_function(model.predict, "lang string, score double, known_script boolean", PART_BYTES)
