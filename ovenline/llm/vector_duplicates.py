"""Near duplicates among embeddings, found through a product-quantised index.

Vectors enter the inverted lists of their nearest coarse centroids. In a list each
is coded by its difference from the list's centroid, cut into subspaces of which
each names its nearest codeword. Two vectors of a list are first compared by
table lookup, one exact and one coded; pairs that may reach the wanted cosine are then
compared exactly. How many lists a vector enters, and from which looked-up value on
a pair is compared, is measured on vectors put exactly at the wanted cosine.

Equal vectors are compared once. Vectors so close to their centroid that any two must
be similar form a core: its links are counted, not searched, so a group of
copies may hold much of the table. Long lists are cut into blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.components import connected_components
from ovenline.llm.texts import bucket
from ovenline.llm.vectors import pack_vectors, unpack, usual_length
from ovenline.session import stored

FIT_ROWS = 32_768  # the index is fitted on about so many vectors
MOST_CENTROIDS = 4096
LIST_ROWS = 64  # vectors for each list, before they enter further lists
BLOCK_ROWS = 2048
CORE_ROWS = 256  # cores from this size on are counted instead of searched
SUBSPACES, CODEWORDS = 8, 256
FOUND_SHARE, COMPARED_SHARE = 0.995, 0.999
CALIBRATED_ON = 2048


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay."""
    scaled = rows / np.maximum(np.abs(rows).max(1, keepdims=True, initial=0), np.finfo(float).tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny) + 0.0


def group_means(rows: np.ndarray, group: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The mean of each group of rows; empty groups keep their old one."""
    order = np.argsort(group, kind="stable")
    names, first = np.unique(group[order], return_index=True)
    means = means.copy()
    means[names] = np.add.reduceat(rows[order], first) / np.diff(np.append(first, len(rows)))[:, None]
    return means


def nearest(rows: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """Numbers of the ``count`` nearest centres of each row, nearest first."""
    half_squares = np.square(centres).sum(1) / 2
    parts = []
    for start in range(0, max(len(rows), 1), 4096):
        far = half_squares - rows[start : start + 4096] @ centres.T
        best = np.argpartition(far, count - 1, 1)[:, :count] if count < len(centres) else np.tile(np.arange(count), (len(far), 1))
        parts.append(np.take_along_axis(best, np.argsort(np.take_along_axis(far, best, 1), 1, kind="stable"), 1))
    return np.concatenate(parts)


def clustered(rows: np.ndarray, count: int, random: np.random.Generator, turns: int = 8) -> np.ndarray:
    """Centres of up to ``count`` clusters by k-means."""
    centres = rows[random.permutation(len(rows))[:count]]
    for _ in range(turns):
        centres = group_means(rows, nearest(rows, centres)[:, 0], centres)
    return centres


@dataclass
class VectorIndex:
    """Centroids, codewords and limits of the index."""

    least_cosine: float
    centroids: np.ndarray
    named: int  # centroids that name a list
    probes: int = 1  # nearest centroids among which a vector's lists are named
    books: tuple[np.ndarray, ...] = ()
    least_lookup: float = -1.0

    def cuts(self) -> list[slice]:
        ends = np.linspace(0, self.centroids.shape[1], min(SUBSPACES, self.centroids.shape[1]) + 1).astype(int)
        return [slice(a, b) for a, b in zip(ends, ends[1:])]

    def lists(self, near: np.ndarray) -> np.ndarray:
        """List numbers of vectors from their nearest centroids."""
        ordered = np.sort(near.astype(np.int64), 1)
        keys = []
        for chosen in combinations(range(near.shape[1]), self.named):
            keys.append(sum(ordered[:, at] * len(self.centroids) ** power for power, at in enumerate(chosen)))
        return np.stack(keys, 1)

    def origin(self, lists: np.ndarray) -> np.ndarray:
        """The centroid from which a list's members are coded."""
        return self.centroids[lists % len(self.centroids)]

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Codewords of differences from an origin, a byte for each subspace."""
        return np.stack([nearest(rows[:, cut], book)[:, 0] for cut, book in zip(self.cuts(), self.books)], 1).astype(np.uint8)

    def looked_up(self, rows: np.ndarray, origin: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Approximate cosines between exact rows and coded members of one list."""
        found = np.repeat((rows @ origin)[:, None], len(codes), 1).astype(np.float32)
        for number, (cut, book) in enumerate(zip(self.cuts(), self.books)):
            table = (rows[:, cut] @ book.T).astype(np.float32)
            found += table[:, codes[:, number]]
        return found

    def core_cosine(self) -> float:
        """Vectors this close to a common centroid are similar to each other, whatever their directions."""
        return float(np.cos(np.arccos(self.least_cosine) / 2 - 1e-9))


def moved(rows: np.ndarray, cosine: float, random: np.random.Generator) -> np.ndarray:
    """Unit vectors in random directions at exactly ``cosine`` from the rows."""
    aside = random.standard_normal(rows.shape)
    aside = unit(aside - (aside * rows).sum(1, keepdims=True) * rows)
    return cosine * rows + np.sqrt(1 - cosine * cosine) * aside


def fit_index(sample: np.ndarray, total: int, least_cosine: float) -> VectorIndex:
    """Fit an index for ``total`` vectors on a sample of them."""
    random = np.random.default_rng(11)
    wanted = max(1, total // LIST_ROWS)
    centroids = unit(clustered(sample, min(wanted, MOST_CENTROIDS, max(1, len(sample) // 8)), random))
    sizes = np.bincount(nearest(sample, centroids)[:, 0], minlength=len(centroids))
    kept: list[int] = []
    for number in np.argsort(-sizes, kind="stable"):  # a group of copies gets one centroid only
        if not kept or (centroids[kept] @ centroids[number]).max() < least_cosine:
            kept.append(int(number))
    index = VectorIndex(least_cosine, centroids[kept], 1)
    while 8 * comb(len(kept), index.named) < wanted and index.named < min(4, len(kept)):
        index.named += 1
    trial = sample[random.permutation(len(sample))[:CALIBRATED_ON]]
    other = moved(trial, least_cosine, random)
    most = min(len(kept), 32)
    near, near_other = nearest(trial, index.centroids, most), nearest(other, index.centroids, most)
    for index.probes in range(index.named, most + 1):
        shared = (near[:, : index.probes, None] == near_other[:, None, : index.probes]).any(2).sum(1)
        if (shared >= index.named).mean() >= FOUND_SHARE:
            break
    lists = index.lists(near[:, : index.probes])
    pick = random.integers(0, lists.shape[1], len(lists))
    origins = index.origin(lists[np.arange(len(lists)), pick])
    every = sample[random.permutation(len(sample))[: 8 * CALIBRATED_ON]]
    homes = nearest(every, index.centroids, index.probes)
    rests = every - index.centroids[homes[np.arange(len(every)), random.integers(0, index.probes, len(every))]]
    index.books = tuple(clustered(np.ascontiguousarray(rests[:, cut]), CODEWORDS, random) for cut in index.cuts())
    codes = index.codes(trial - origins)
    coded = np.concatenate([book[codes[:, number]] for number, book in enumerate(index.books)], 1)
    values = (other * (origins + coded)).sum(1)
    index.least_lookup = float(np.quantile(values, 1 - COMPARED_SHARE)) - 0.02
    return index


def code_vectors(distinct: DataFrame, index: VectorIndex) -> DataFrame:
    """For each node its lists, its codes in each of them, and its centroid if it lies in that one's core."""
    length = index.centroids.shape[1]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 4096):
                batch = whole.slice(start, 4096)
                rows = unpack(batch.column("packed"), length, np.float64)
                near = nearest(rows, index.centroids, index.probes)
                lists = index.lists(near)
                codes = np.stack([index.codes(rows - index.origin(own)) for own in lists.T], 1)
                inside = np.einsum("ij,ij->i", rows, index.centroids[near[:, 0]]) >= index.core_cosine()
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(np.where(inside, near[:, 0], -1)),
                     pa.ListArray.from_arrays(ends, pa.array(lists.ravel())), pa.array([row.tobytes() for row in codes])],
                    ["node", "core", "lists", "codes"],
                )

    return distinct.select("node", "packed").mapInArrow(code, "node long, core long, lists array<long>, codes binary")


def meeting_blocks(coded: DataFrame, index: VectorIndex, cores: list[int]) -> DataFrame:
    """A row for each node and pair of blocks in which it meets others of one of its lists.

    A list's members outside ``cores`` and those of each core are cut into blocks of
    their own. Blocks of one core never meet, nor do those of cores too far apart for any link.
    """
    near = index.centroids[cores] @ index.centroids[cores].T >= np.cos(2 * np.arccos(index.least_cosine))
    close = [f"{cores[a]} {cores[b]}" for a, b in np.argwhere(np.triu(near, 1)).tolist()]
    core = F.when(F.col("core").isin(cores), F.col("core")).otherwise(-1).alias("core")
    entries = coded.select("node", core, F.posexplode("lists").alias("at", "list"))
    last = F.ceil(F.col("count") / BLOCK_ROWS) - 1
    counts = stored(entries.groupBy("list", "core").count().select("list", "core", last.alias("last")))
    blocks = counts.select("list", "core", F.explode(F.sequence(F.lit(0), "last")).alias("block"))
    blocks = blocks.select("list", F.struct("core", "block").alias("one"))
    both = F.concat_ws(" ", F.least("one.core", "two.core"), F.greatest("one.core", "two.core"))
    meets = (F.least("one.core", "two.core") < 0) | both.isin(close)
    pairs = blocks.join(blocks.withColumnRenamed("one", "two"), "list").where((F.col("one") <= F.col("two")) & meets)
    sides = pairs.select("list", "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("own"))
    block = F.pmod(F.xxhash64("node"), F.col("last") + 1).alias("block")
    placed = entries.join(counts, ["list", "core"]).select("node", "at", "list", F.struct("core", block).alias("own"))
    return placed.join(sides, ["list", "own"]).select(
        "node", "at", "list", "one", "two", (F.col("own") == F.col("one")).alias("first"), (F.col("one") == F.col("two")).alias("alone")
    )


def joined_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest that the links (a, b) connect it with."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def search(index: VectorIndex):
    """Function of a group of entries: links of each node and a node that stands for those it is linked with."""
    length = index.centroids.shape[1]

    def links(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).combine_chunks()
        rows = unpack(column("packed"), length, np.float64)
        lists = column("lists").flatten().to_numpy().reshape(len(rows), -1)
        codes = unpack(column("codes"), len(index.books), np.uint8).reshape(len(rows), -1, len(index.books))
        codes = codes[np.arange(len(rows)), column("at").to_numpy()]
        node, copies = column("node").to_numpy(), column("copies").to_numpy()
        own, alone = table.column("list")[0].as_py(), table.column("alone")[0].as_py()
        first = column("first").to_numpy(zero_copy_only=False)
        queries, members = np.flatnonzero(first), np.flatnonzero(first if alone else ~first)
        origin = index.origin(np.array([own]))[0]
        found = [(np.empty(0, np.int64),) * 2]
        for start in range(0, len(queries), 256):
            some = queries[start : start + 256]
            close = index.looked_up(rows[some], origin, codes[members]) >= index.least_lookup
            a, b = np.nonzero(close)
            a, b = some[a], members[b]
            if alone:
                # Lookups are lopsided: a pair counts as soon as either way finds it.
                a, b = np.minimum(a, b), np.maximum(a, b)
                a, b = a[a < b], b[a < b]
            for part in range(0, len(a), 1 << 16):
                x, y = a[part : part + (1 << 16)], b[part : part + (1 << 16)]
                real = np.einsum("ij,ij->i", rows[x], rows[y]) >= index.least_cosine
                x, y = x[real], y[real]
                # A pair that meets in several lists counts in the first of them.
                shared = np.where((lists[x][:, :, None] == lists[y][:, None, :]).any(2), lists[x], np.iinfo(np.int64).max)
                here = shared.min(1, initial=np.iinfo(np.int64).max) == own
                found.append((x[here], y[here]))
        a, b = (np.concatenate(ends) for ends in zip(*found))
        if alone and len(a):
            a, b = np.divmod(np.unique(a * len(rows) + b), len(rows))
        count = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root = joined_roots(len(rows), a, b)
        linked = np.flatnonzero(count)
        return pa.table({"node": node[linked], "links": count[linked].astype(np.int64), "root": node[root[linked]]})

    return links


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", least_cosine: float = 0.9
) -> DataFrame:
    """A row for each vector: how many others it is linked with and the smallest id that links lead to.

    Vectors are linked if their cosine in double precision is at least ``least_cosine``.
    A vector that is null, zero, of another length than most or holds null or
    non-finite entries is linked with nothing. Rows that repeat a vector are linked with each
    other. Null ids never name a component that has others. The index misses
    about one link in 200 at the very limit, next to none above it.
    """
    length = usual_length(vectors, column)
    found = vectors.select(F.col(id_column).alias("item_id"), F.col(column).alias("vector"))
    alone = lambda rows: rows.select(
        F.col("item_id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("item_id").alias("component_id")
    )
    if not length:
        return alone(found)
    packed = pack_vectors(length, unit)("vector")
    items = stored(found.select("item_id", F.nullif(packed, F.lit(bytes(8 * length))).alias("packed")))
    whole = items.where("packed IS NOT NULL")
    distinct = stored(
        whole.groupBy("packed").agg(F.count("*").alias("copies"), F.min("item_id").alias("smallest"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    total = distinct.count()
    wide = 1 << 20
    sample = distinct.where(bucket("node", "index", wide) < int(wide * min(1.0, FIT_ROWS / max(total, 1)))).select("packed")
    rows = np.frombuffer(b"".join(bytes(row[0]) for row in sample.toLocalIterator()), np.float64).reshape(-1, length)
    if not total:
        return alone(items)
    links = linked_nodes(distinct, fit_index(rows, total, least_cosine))
    counted = stored(links.groupBy("node").agg(F.sum("links").alias("links")))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counted, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = stored(known.select("packed", "smallest", "root", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = stored(known.groupBy("root").agg(F.min("smallest").alias("component_id")))
    answers = stored(known.join(named, "root").select("packed", "n_links", "component_id"))
    return items.join(answers, "packed", "left").select(
        F.col("item_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("item_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def linked_nodes(distinct: DataFrame, index: VectorIndex) -> DataFrame:
    """(node, links, root): links found for a node, and one node that stands for all of these."""
    coded = stored(code_vectors(distinct, index))
    vectors = distinct.select("node", "copies", "packed").join(coded, "node")
    sizes = coded.where("core >= 0").groupBy("core").count().where(F.col("count") >= CORE_ROWS)
    cores = sorted(row["core"] for row in sizes.collect())  # at most one for each centroid
    searched = meeting_blocks(coded, index, cores).join(vectors.drop("core"), "node").groupBy("list", "one", "two").applyInArrow(
        search(index), "node long, links long, root long"
    )
    members = vectors.where(F.col("core").isin(cores)).select("node", "copies", "core")
    whole = stored(members.groupBy("core").agg(F.sum("copies").alias("all_copies"), F.min("node").alias("root")))
    # One row for each centroid at most, so it is small however large the cores are.
    counted = members.join(F.broadcast(whole), "core").select("node", (F.col("all_copies") - F.col("copies")).alias("links"), "root")
    return stored(searched.unionByName(counted))
