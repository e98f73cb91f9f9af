"""Near duplicates by SimHash fingerprints, found with a pigeonring filter.

Two documents are linked if their 64-bit fingerprints differ in at most
``most_bits`` bits. The bits are laid out as a ring of segments. Whenever the
differences stay within the limit, some segment begins a chain in which the
first ``n`` segments together differ in no more than ``n / segments`` of the limit,
for every ``n``. So only fingerprints that agree on the beginning of such a chain, but for
the one bit its share allows, need to meet, and most that meet are dropped by the
next link of the chain before the whole fingerprints are compared.

Equal fingerprints are one node of the graph. Of a large group of similar
fingerprints only links that connect it are returned, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.llm.components import connected_components
from ovenline.llm.texts import text_function
from ovenline.session import stored

SEED = 42
SMALL_RUN = 16
#: Most bits of a fingerprint that a key may hold.
KEY_BITS = 32


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set."""
    totals = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255  # a byte holds the sum of 255 bits
        totals += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        totals += bits[whole:].sum(0, dtype=np.int64)
    return totals


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-shingle_words].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    if not hashes:
        hashes = [digest(joined, SEED)]
    ones = set_bits(np.array(hashes, np.uint64)) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def simhash(shingle_words: int = 4):
    """Column function: SimHash of a text as a signed long; null and wordless texts give 0."""
    return text_function(
        lambda texts: pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64()), "long"
    )


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


class Ring:
    """The segments of a 64-bit fingerprint and what chains of them may differ in.

    Fingerprints meet if the first ``chain`` segments of a chain agree, but for one bit of the last
    if the budget allows it by then. Longer chains make larger keys and so fewer that meet.
    """

    def __init__(self, most_bits: int, segments: int):
        if not most_bits < 2 * segments <= 128:
            raise ValueError("a first segment may differ in one bit at most; take more segments")
        cuts = [64 * i // segments for i in range(segments + 1)]
        self.masks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
        self.starts, self.most_bits, self.segments = cuts[:-1], most_bits, segments
        longest = max(1, KEY_BITS * segments // 64)
        allowing = (n for n in range(1, longest + 1) if most_bits * n >= segments)
        self.chain = next(allowing, longest)
        self.one_bit = most_bits * self.chain >= segments

    def keys(self) -> list[tuple[int, int, int]]:
        """(key number, rotation, bits compared after it) of each way in which chains may meet.

        The number is the bit left out, or else the first bit of the chain's last segment.
        """
        found = []
        for first, start in enumerate(self.starts):
            links = [self.masks[(first + n) % self.segments] for n in range(self.chain)]
            whole = (1 << sum(map(int.bit_count, links))) - 1
            bits = [bit for bit in range(64) if links[-1] >> bit & 1]
            if self.one_bit:
                found += [(bit, start, whole & ~(1 << (bit - start) % 64)) for bit in bits]
            else:
                found.append((bits[0], start, whole))
        return found

    def within(self, differences: np.ndarray, first: int) -> np.ndarray:
        """Positions of the differences whose chain from segment ``first`` stays in its budgets."""
        left, mask = np.arange(len(differences)), 0
        for links in range(1, self.segments + 1):
            mask |= self.masks[(first + links - 1) % self.segments]
            count = np.bitwise_count(differences[left] & np.uint64(mask))
            left = left[count <= self.most_bits * links // self.segments]
        return left


def connecting_links(members: np.ndarray, ring: Ring, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members which any links connect, less than one for each member."""
    waiting: list[int] = []
    while len(members):
        if not waiting:
            waiting, members = [members[0]], members[1:]
        node = waiting.pop()
        near = ring.within(members ^ node, first)
        if len(near):
            found = members[near]
            yield np.full(len(found), node), found
            waiting.extend(found)
            members = np.delete(members, near)


def link_runs(keys: np.ndarray, prints: np.ndarray, ring: Ring) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within runs of equal keys; the keys are sorted."""
    edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    last = np.searchsorted(ring.starts, keys >> 32, side="right") - 1
    segment = (last - ring.chain + 1) % ring.segments
    for lag in range(1, min(SMALL_RUN, len(keys))):
        pairs = np.flatnonzero(small[lag:] & (keys[lag:] == keys[:-lag]))
        if not len(pairs):
            break
        a, b, begins = prints[pairs], prints[pairs + lag], segment[pairs]
        # Chains that agree in every bit meet under each bit left out; the first one is enough.
        same = ((a ^ b) & np.array(ring.masks, np.uint64)[last[pairs]]) == 0
        kept = ~same | ((keys[pairs] >> 32) == np.array(ring.starts)[last[pairs]])
        a, b, begins = a[kept], b[kept], begins[kept]
        for first in range(ring.segments):
            own = np.flatnonzero(begins == first)
            near = own[ring.within(a[own] ^ b[own], first)]
            yield a[near], b[near]
    for at in np.flatnonzero(sizes > SMALL_RUN):
        yield from connecting_links(prints[edges[at] : edges[at + 1]], ring, int(segment[edges[at]]))


def similar_fingerprints(prints: DataFrame, most_bits: int = 4, segments: int = 5) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) within ``most_bits`` bits."""
    ring = Ring(most_bits, segments)
    ways = F.array(*(
        F.struct(F.lit(n << 32).cast("long").alias("n"), F.lit(start).alias("start"), F.lit(bits).cast("long").alias("bits"))
        for n, start, bits in ring.keys()
    ))
    rotated = F.expr("shiftrightunsigned(print, w.start) | shiftleft(print, 64 - w.start)")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = (
        prints.repartition(tasks, "print")  # each row becomes dozens, so all tasks should take part
        .select("print", F.explode(ways).alias("w"))
        .select(F.col("w.n").bitwiseOR(rotated.bitwiseAND(F.col("w.bits"))).alias("key"), "print")
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.empty(0, np.int64), np.empty(0, np.uint64)

        def rows(until: int) -> Iterator[pa.RecordBatch]:
            for a, b in link_runs(keys[:until], members[:until], ring):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys) >= 1 << 18 and keys[0] != keys[-1]:
                until = int(np.searchsorted(keys, keys[-1]))  # the last run may go on
                yield from rows(until)
                keys, members = keys[until:], members[until:]
        if len(keys):
            yield from rows(len(keys))

    return meeting.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    most_bits: int = 4,
) -> DataFrame:
    """One row per document with its fingerprint and the smallest id that links lead to.

    Texts without words share fingerprint zero. Null ids get a component
    like others but never name one unless the whole component has null ids.
    """
    marked = stored(
        docs.select(F.col(id_column).alias("item_id"), simhash(shingle_words)(text_column).alias("print"))
    )
    smallest = marked.groupBy("print").agg(F.min("item_id").alias("item_id"))
    roots = connected_components(similar_fingerprints(smallest.select("print"), most_bits))
    rooted = stored(
        smallest.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
            "print", "item_id", F.coalesce("root", "print").alias("root")
        )
    )
    # Stored, so that the join can split the rows of a large component.
    named = stored(rooted.groupBy("root").agg(F.min("item_id").alias("component_id")))
    components = stored(rooted.join(named, "root").select("print", "component_id"))
    return marked.join(components, "print").select(
        F.col("item_id").alias(id_column), hex_digits(F.col("print")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    most_bits: int = 4,
) -> DataFrame:
    """The documents with one for each group of similar texts, all columns unchanged.

    The smallest id of a group stays; rows that share an id count as one document.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, most_bits)
    kept = found.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("own id"))
    return docs.join(kept, docs[id_column].eqNullSafe(kept["own id"]), "left_semi")
