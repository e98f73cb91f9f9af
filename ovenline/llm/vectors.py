"""Embedding vectors as packed rows: shared by the operators on embeddings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most frequent length of the vectors that are neither null nor empty, 0 without any; ties go to the longest."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count().where("size > 0")
    found = sizes.orderBy(F.col("count").desc(), F.col("size").desc()).first()
    return found["size"] if found else 0


def pack_vectors(length: int, convert: Callable[[np.ndarray], np.ndarray]):
    """Column function: a vector as the bytes of its converted 8-byte numbers.

    ``convert`` gets a matrix of doubles, a row for each vector, and returns one
    of 8-byte numbers. Vectors that are null, of another length or hold null or
    non-finite numbers give null.
    """

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        right = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False).to_numpy(zero_copy_only=False)
        numbers = vectors.filter(pa.array(right)).flatten().cast(pa.float64())
        matrix = pc.fill_null(numbers, np.nan).to_numpy(zero_copy_only=False).reshape(-1, length)
        finite = np.isfinite(matrix).all(1)
        right[right] = finite
        rows = np.ascontiguousarray(convert(matrix[finite]))
        ends = np.zeros(len(right) + 1, np.int32)
        np.cumsum(right * (8 * length), out=ends[1:])
        mask = pa.py_buffer(np.packbits(right, bitorder="little"))
        return pa.Array.from_buffers(pa.binary(), len(right), [mask, pa.py_buffer(ends), pa.py_buffer(rows)])

    return pack


def unpack(packed: pa.Array, length: int, kind: type) -> np.ndarray:
    """The matrix behind packed vectors; nulls take no row."""
    joined = b"".join(packed.drop_null().to_pylist())
    return np.frombuffer(joined, kind).reshape(-1, length)
