"""Quality rules from compression ratios.

Repetitive text compresses far better than prose and encoded or random text
hardly at all. The zstandard ratio (compressed / plain bytes) is taken over
the whole document and over fixed chunks of it, since a long document can hide
a repetitive half. Short texts compress worse than long ones, so the accepted
band depends on the length.

Text in few letters, such as hex digits, reaches the ratio of prose without
being any. So short pieces are also compressed with a dictionary of good texts:
prose shrinks by what it shares with them, noise does not. The bands and the
dictionary are learned from texts labelled good, which must cover the languages
and scripts to be kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.texts import stratified_sample, text_function

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: From this many bytes on, the lowest and highest accepted ratio and the highest foreign share; for prose of any kind.
BANDS = (
    (0, 0.0, float("inf"), float("inf")),
    (128, 0.40, 1.15, float("inf")),
    (512, 0.35, 0.90, float("inf")),
    (2048, 0.30, 0.75, float("inf")),
    (8192, 0.25, 0.70, float("inf")),
    (65536, 0.20, 0.70, float("inf")),
)
PIECE_BYTES = 512
#: Lengths whose bands are learned, each up to the next; longer texts are also judged by their chunks.
LEARNED_FROM = (128, 256, 512, 1024, 2048, 4096)
LEARNED_BYTES = 2 * LEARNED_FROM[-1]


@dataclass(frozen=True)
class CompressionRule:
    """``chunk_bytes`` long chunks outside their band may hold at most ``bad_share`` of a document."""

    bands: tuple[tuple[int, float, float, float], ...] = BANDS
    chunk_bytes: int = 4096
    bad_share: float = 0.5
    level: int = 3
    dictionary: bytes = b""

    def band(self, size: int) -> tuple[float, float, float]:
        return next(limits for least, *limits in reversed(self.bands) if size >= least)

    def accepts(self, size: int, ratio: float, foreign: float) -> bool:
        low, high, most_foreign = self.band(size)
        return low <= ratio <= high and foreign <= most_foreign


@lru_cache(maxsize=2)
def primed_packer(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(dictionary)
    primed.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=primed)


def foreign_share(plain: bytes, dictionary: bytes, level: int) -> float:
    """Compressed / plain bytes of the pieces of a text, given the dictionary; 0 without one."""
    if not dictionary or not plain:
        return 0.0
    packer = primed_packer(dictionary, level)
    pieces = (plain[start : start + PIECE_BYTES] for start in range(0, len(plain), PIECE_BYTES))
    return sum(len(packer.compress(piece)) for piece in pieces) / len(plain)


def learn_rule(good: list[str], lost: float = 0.002, least: int = 200) -> CompressionRule:
    """The rule that beginnings of good texts keep to, but for a share of ``lost`` at each limit of the ratio.

    The foreign share may go halfway from theirs to that of noise, which is 1, so
    that other texts in the same letters stay. Half of the texts fill the dictionary and the other half set the limits.
    With fewer than ``least`` texts the general rule stays. Lengths that too few
    texts reach keep its band of ratios, with the foreign share of the length before.
    """
    general = CompressionRule()
    plain = sorted({text.encode()[:LEARNED_BYTES] for text in good if text})
    if len(plain) < least:
        return general
    dictionary = zstandard.train_dictionary(1 << 16, plain[::2]).as_bytes()
    packer = zstandard.ZstdCompressor(level=general.level)
    bands, most_foreign = [], float("inf")
    for start in sorted({*LEARNED_FROM, *(band[0] for band in BANDS)}):
        low, high, _ = general.band(start)
        cuts = [text[:size] for text in plain[1::2] for size in (start, 2 * start - 1) if len(text) >= size]
        if start in LEARNED_FROM and len(cuts) >= least // 2:
            ratios = [len(packer.compress(cut)) / len(cut) for cut in cuts]
            low, high = np.quantile(ratios, [lost, 1 - lost]).tolist()
            foreign = [foreign_share(cut, dictionary, general.level) for cut in cuts]
            most_foreign = (1 + float(np.quantile(foreign, 1 - lost))) / 2
        bands.append((start, low, high, most_foreign))
    return CompressionRule(tuple(bands), dictionary=dictionary)


def train_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = 4000
) -> CompressionRule:
    """Learn the rule from about ``most`` documents whose ``quality`` is 1 in ``labels``.

    The driver receives the beginnings of these documents only.
    """
    good = stratified_sample(labels.where("quality = 1"), "quality", id_column, most, "quality").select(id_column)
    begins = docs.select(id_column, F.substring(text_column, 1, LEARNED_BYTES).alias("begin"))
    found = begins.join(F.broadcast(good.distinct()), id_column).select("begin")
    return learn_rule([row["begin"] for row in found.collect()])


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    code = ids[:count]
    for step in range(1, window):
        if step > 1 and len(numbers) > 1 << 20:  # keeps the code within 64 bits
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(numbers) + ids[step : step + count]
    _, inverse, times = np.unique(code, return_inverse=True, return_counts=True)
    again = times[inverse] > 1
    covered = np.zeros(len(words), bool)
    for step in range(window):
        covered[step : step + count] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(texts: list[str], rule: CompressionRule) -> pa.Array:
    """Counts, ratios and verdict of each text."""
    packer = zstandard.ZstdCompressor(level=rule.level)
    rows = []
    for text in texts:
        plain = text.encode()
        words = plain.split()
        ratio = len(packer.compress(plain)) / len(plain) if plain else 0.0
        bad = 0
        if len(plain) > rule.chunk_bytes:
            for start in range(0, len(plain), rule.chunk_bytes):
                chunk = plain[start : start + rule.chunk_bytes]
                foreign = foreign_share(chunk, rule.dictionary, rule.level)
                if not rule.accepts(len(chunk), len(packer.compress(chunk)) / len(chunk), foreign):
                    bad += len(chunk)
        bad_share = bad / len(plain) if plain else 0.0
        rows.append((
            len(words),
            len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)),
            duplicate_lines(text),
            repeated_words(words),
            ratio,
            bad_share,
            bad_share <= rule.bad_share
            and rule.accepts(len(plain), ratio, foreign_share(plain, rule.dictionary, rule.level)),
        ))
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], MEASURES)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunk_share", "in_band"]


def compression_verdict(rule: CompressionRule = CompressionRule()):
    """Column function: struct of word statistics, compression ratios and ``in_band``.

    Null and empty texts have no words and ratio 0 and lie in the band of
    empty texts, so callers decide on them by ``n_words``.
    """
    fields = ", ".join(
        f"{name} {kind}" for name, kind in zip(MEASURES, ["long"] * 5 + ["double"] * 2 + ["boolean"])
    )
    return text_function(lambda texts: measure(texts, rule), fields)


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: CompressionRule = CompressionRule(),
    least_words: int = 50,
    most_repeated_percent: int = 50,
) -> DataFrame:
    """One row per document with its statistics and whether it is kept.

    ``base_failed`` marks texts with too few words or too many repeated ones;
    the others are kept if their compression ratios lie in the bands.
    Repeated rows are judged each on its own.
    """
    found = docs.select(F.col(id_column), compression_verdict(rule)(text_column).alias("m"))
    failed = (F.col("m.n_words") < least_words) | (
        100 * F.col("m.n_repeat_words") > most_repeated_percent * F.col("m.n_words")
    )
    return found.select(
        id_column, *(f"m.{name}" for name in MEASURES[:-1]), failed.alias("base_failed"),
        (~failed & F.col("m.in_band")).alias("kept"),
    )
