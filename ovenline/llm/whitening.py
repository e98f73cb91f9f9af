"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The principal directions of the centred vectors X come from a bidiagonal matrix
that grows by one row and column a step. A step has two passes over the
vectors: X times the newest right vector gives a new left vector, and X
transposed times that one gives the next right vector. Both are made orthogonal
to all earlier ones. The singular values of the small bidiagonal matrix,
computed on the driver, give the deviations along the components.

A left vector is as long as the table. It is never stored: it equals X times a
short vector of coefficients, so every task rebuilds its share of all left vectors
from its own rows. A lost task only repeats its rows, and what reaches the
driver is one sum of a few short vectors from each partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.vectors import pack_vectors, unpack, usual_length
from ovenline.session import stored

BLOCK_ROWS = 2048
PARTITION_BYTES = 4 << 20
LARGEST = 1 << 40
NEGLIGIBLE = 1e-13


@dataclass
class Whitening:
    """Mean, components (rows) and variances of ``count`` distinct whole-number vectors."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.sums / self.count

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance along the components, a row for each vector."""
        return self.centred(rows) @ (self.components / np.sqrt(self.variances)[:, None]).T


def whole_numbers(length: int, scale: float):
    """Column function: packed vector of ``floor(scale * entry)``, held within 2 ** 40 on either side."""
    return pack_vectors(
        length, lambda rows: np.clip(np.floor(scale * rows), -LARGEST, LARGEST).astype(np.int64)
    )


def distinct_blocks(packed: DataFrame, length: int) -> DataFrame:
    """Every distinct packed vector once, stored in blocks of up to ``BLOCK_ROWS``."""
    spark = packed.sparkSession
    most = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    parts = min(most, ceil(packed.count() * 8 * length / PARTITION_BYTES)) or 1

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = b"".join(batch.column(0).slice(start, BLOCK_ROWS).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    return stored(packed.select("packed").distinct().coalesce(parts).mapInArrow(join, "block binary"))


def summed(blocks: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``measure`` makes of each; one row a partition reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = measure(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([str(total.dtype)])], ["total", "kind"])

    parts = [np.frombuffer(row["total"], row["kind"]) for row in blocks.mapInArrow(add, "total binary, kind string").collect()]
    return np.sum(parts, axis=0)


class Bidiagonalisation:
    """The growing factorisation X V = U B of the centred vectors."""

    def __init__(self, blocks: DataFrame, mean: np.ndarray, seed: int = 7):
        self.blocks, self.mean = blocks, mean
        self.random = np.random.default_rng(seed)
        length = len(mean)
        self.right = np.empty((0, length))
        self.left = np.empty((0, length))  # coefficients: left vector i is X @ left[i]
        self.small = np.zeros((0, 0))
        self.pending = self.unseen_direction()
        self.coupling = 0.0

    def unseen_direction(self) -> np.ndarray:
        """A random unit vector at right angles to all right vectors."""
        return self.orthogonal(self.random.standard_normal(len(self.mean)))[0]

    def orthogonal(self, vector: np.ndarray) -> tuple[np.ndarray, float]:
        """The unit vector and length of what the right vectors leave of ``vector``, taken off twice."""
        for _ in range(2):
            vector = vector - self.right.T @ (self.right @ vector)
        size = float(np.linalg.norm(vector))
        return (vector / size if size else vector), size

    def products(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        mean = self.mean
        return summed(self.blocks, len(mean), lambda rows: measure(rows - mean))

    def step(self, scale: float) -> None:
        """Add one right and one left vector; ``scale`` is the length below which a vector counts as zero."""
        right, earlier = self.pending, self.left
        shares = self.products(lambda x: (x @ earlier.T).T @ (x @ right))
        new = right - shares @ earlier
        measured = self.products(lambda x: np.concatenate([[(u := x @ new) @ u], (x @ earlier.T).T @ u, x.T @ u]))
        size = float(np.sqrt(measured[0]))
        again, onward = measured[1 : len(earlier) + 1], measured[len(earlier) + 1 :]
        steps = len(self.right)
        grown = np.zeros((steps + 1, steps + 1))
        grown[:steps, :steps] = self.small
        if steps:
            grown[steps - 1, steps] = self.coupling
        self.right = np.vstack([self.right, right])
        if size > scale:
            grown[steps, steps] = size
            self.left = np.vstack([earlier, (new - again @ earlier) / size])
            following, self.coupling = self.orthogonal(onward / size)
        else:  # the direction holds no variance
            self.left = np.vstack([earlier, np.zeros_like(right)])
            following, self.coupling = right, 0.0  # nothing leads on from here
        self.small = grown
        if self.coupling <= scale:
            following, self.coupling = self.unseen_direction(), 0.0
        self.pending = following

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray, float]:
        """Singular values and right singular vectors so far, and how far the leading ones are from exact."""
        left, values, right = np.linalg.svd(self.small)
        open_end = self.coupling * np.abs(left[-1, :count]).max(initial=0.0)
        return values[:count], right[:count] @ self.right, open_end


def train_whitening(packed: DataFrame, length: int, components: int = 4) -> Whitening | None:
    """Learn the leading components from the distinct vectors in column ``packed``.

    Components without variance are left out; None stands for an empty table.
    A step costs two passes; there are as many steps as the leading components
    need to be exact in double precision, at most one for each dimension.
    """
    blocks = distinct_blocks(packed, length)
    if blocks.isEmpty():
        return None
    counted = summed(blocks, length, lambda rows: np.append(rows.sum(0), len(rows)))
    count, sums = int(counted[-1]), counted[:-1]
    mean = sums / count
    total = float(summed(blocks, length, lambda rows: np.array([np.square(rows - mean).sum()]))[0])
    factors = Bidiagonalisation(blocks, mean)
    scale = NEGLIGIBLE * np.sqrt(total)
    values, directions = np.empty(0), np.empty((0, length))
    while total and len(factors.right) < length:
        factors.step(scale)
        values, directions, open_end = factors.leading(components)
        # A restart leaves no coupling, yet equal variances may still be unseen.
        if len(values) == components and 0 < open_end <= NEGLIGIBLE * values[0]:
            break
    real = values > 1e-9 * np.sqrt(total)
    model = Whitening(count, sums, directions[real], np.square(values[real]) / count, total / count)
    if real.any():
        model.identity_error = identity_error(blocks, model)
    return model


def identity_error(blocks: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    size = len(model.components)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = model.whiten(rows)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = summed(blocks, len(model.sums), moments) / model.count
    covariance = found[size:].reshape(size, size) - np.outer(found[:size], found[:size])
    return float(np.abs(covariance - np.eye(size)).max())


def deviations(rows: np.ndarray, model: Whitening) -> pa.Array:
    """Exact squared distance from the mean, times the squared count: whole numbers of up to 38 digits."""
    reach = model.count * int(np.abs(rows).max(initial=0)) + int(np.abs(model.sums).max())
    kind = np.int64 if reach * reach * len(model.sums) < 1 << 63 else object
    apart = rows.astype(kind) * model.count - model.sums.astype(kind)
    found = (apart * apart).sum(1)
    if kind is object:
        found = [value if value < 10**38 else None for value in found]
    return pa.array(found, pa.int64() if kind is np.int64 else pa.decimal128(38, 0)).cast(pa.decimal128(38, 0))


def whiten_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = 4, scale: float = 256.0
) -> DataFrame:
    """A row for each vector and component: id, component (from 1), deviation, whitened and measures of the fit.

    Vectors are taken as whole numbers ``floor(scale * entry)``, and each distinct
    one counts once in the fit. Vectors that are null, empty or hold null or
    non-finite entries give no rows, nor do those of another length than most.
    Repeated ids give a row each. Fewer components come back where fewer hold
    variance, so a table of equal vectors gives no rows. ``deviation`` is null
    beyond 38 digits.
    """
    spark = vectors.sparkSession
    length = usual_length(vectors, column)
    schema = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    id_type = vectors.schema[id_column].dataType.simpleString()
    empty = spark.createDataFrame([], f"item_id {id_type}, {schema}").withColumnRenamed("item_id", id_column)
    if not length:
        return empty
    packed = vectors.select(F.col(id_column).alias("item_id"), whole_numbers(length, scale)(F.col(column)).alias("packed"))
    packed = packed.where("packed IS NOT NULL")
    model = train_whitening(packed, length, components)
    if model is None or not len(model.components):
        return empty

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def place(rows: pa.Array) -> pa.Array:
        matrix = unpack(rows, length, np.int64)
        white = pa.array(model.whiten(matrix).ravel())
        ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * len(model.components))
        return pa.StructArray.from_arrays([deviations(matrix, model), pa.ListArray.from_arrays(ends, white)], ["deviation", "whitened"])

    explained = F.array(*(F.lit(float(share)) for share in model.variances / model.total_variance))
    placed = packed.select("item_id", place("packed").alias("placed"))
    rows = placed.select("item_id", "placed.deviation", F.posexplode("placed.whitened").alias("at", "whitened"))
    return rows.select(
        F.col("item_id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
