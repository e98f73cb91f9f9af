"""Shared pieces of the text operators: column functions over whole texts,
bounded training samples and tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.sources.tables import read_table

SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts as lists of about ``most_bytes`` at most; a longer text comes alone, null as ``""``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        taken = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, taken + most_bytes, side="right")))
        yield [text or "" for text in texts.slice(start, stop - start).to_pylist()]
        start = stop


def text_function(
    function: Callable[[list[str]], pa.Array], returns: str, most_bytes: int = SLICE_BYTES
) -> Callable[[str], Column]:
    """A Spark column function from one that maps a list of texts to an Arrow array.

    The function gets about ``most_bytes`` of text at a time.
    Only the text column travels to Python, so other columns of the frame
    keep their names and values whatever they are called.
    """

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        parts = [function(part) for part in slices(texts, most_bytes)] or [function([])]
        return pa.concat_arrays(parts)

    return apply


def bucket(column: str, salt: str, buckets: int = 1 << 20) -> Column:
    """A stable pseudo-random bucket number of a value."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(column)), F.lit(buckets))


def stratified_sample(rows: DataFrame, label: str, key: str, most_per_label: int, salt: str) -> DataFrame:
    """About ``most_per_label`` rows of every label, chosen by a hash of ``key``.

    The share of each label follows from its count, so the size of the sample
    is bounded however large the input grows, and rare labels are kept whole.
    Only labels and their counts reach the driver.
    """
    counts = rows.groupBy(label).count().collect()
    wide = 1 << 20
    limit = F.lit(0)
    for value, count in counts:
        limit = F.when(F.col(label) == F.lit(value), int(wide * min(1.0, most_per_label / count))).otherwise(limit)
    return rows.where(bucket(key, salt, wide) < limit)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
