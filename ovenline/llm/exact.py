"""Exact duplicates by a tree merge of sorted digest runs.

Every stored partition of the documents makes one run: its digests in order, each
once, with the id to keep and the number of its copies. In each round ``FAN_IN``
neighbouring runs are dealt out by digest, sorted and merged in one pass, in which
the best id of equal digests is the first to come; after the last round one run, spread over
the cluster, holds every digest once. The result returns the way it came: a
digest's winner goes to each first run that holds it, and from there to the
documents. So a text copied a million times is nowhere gathered in one task.

Where digests meet they are verified: texts count as equal only if their
length and a second, independent hash agree too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.session import stored

LEVELS = 2
FAN_IN = 16
DIGEST = ["digest", "size", "check"]


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as 64 lower-case hex digits; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def digest_columns(text: Column) -> list[Column]:
    """What ``digest_groups`` compares of a text: its digest, its bytes and a second hash; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return [F.unhex(text_digest(text)).alias("digest"), F.octet_length(text).alias("size"), F.xxhash64(text).alias("check")]


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows with equal run and digest: the first stays, with the copies of all."""
    open_row = None  # of a group that the next batch may continue
    for batch in batches:
        if open_row is not None:
            batch = pa.concat_batches([pa.RecordBatch.from_arrays(open_row.columns, schema=batch.schema), batch])
        if not len(batch):
            continue
        new = np.zeros(len(batch), bool)
        new[0] = True
        for name in ("run", *DIGEST):
            column = batch.column(name)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(new)
        copies = np.add.reduceat(batch.column("copies").to_numpy(), first)
        merged = batch.take(pa.array(first)).set_column(batch.schema.get_field_index("copies"), "copies", pa.array(copies))
        open_row = merged[-1:]
        yield merged[:-1]
    if open_row is not None:
        yield open_row


def merged_runs(runs: DataFrame, keep_largest: bool) -> DataFrame:
    """Sort the runs that share a partition and merge them in one pass."""
    best = F.col("keep_id").desc_nulls_last() if keep_largest else F.col("keep_id").asc_nulls_last()
    return runs.sortWithinPartitions("run", *DIGEST, best).mapInArrow(merge_sorted, runs.schema)


def digest_groups(items: DataFrame, keep_largest: bool = True, levels: int = LEVELS, fan_in: int = FAN_IN) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to rows of (``item_id``, ``digest``, ``size``, ``check``).

    Null ids lose against any other id; a group of null ids only keeps null.
    Rows that repeat an id count each in ``group_size``.
    """
    run = F.pmod(F.spark_partition_id(), F.lit(fan_in**levels)).alias("run")
    items = stored(items.select(run, "*"))
    single = items.select("run", *DIGEST, F.col("item_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    first = merged = stored(merged_runs(single, keep_largest))
    for _ in range(levels):
        dealt = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("run", "digest")
        merged = merged_runs(dealt, keep_largest)
    winners = stored(merged.select(*DIGEST, "keep_id", F.col("copies").alias("group_size")))
    by_run = stored(first.select("run", *DIGEST).distinct().join(winners, DIGEST))
    return items.join(by_run, ["run", *DIGEST]).drop("run")


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_largest: bool = True
) -> DataFrame:
    """One row per document: the id kept of its group of equal texts, the group's size and the digest.

    Null texts equal the empty text. Ties cannot arise between different ids;
    rows repeating the kept id are all marked as kept.
    """
    items = docs.select(F.col(id_column).alias("item_id"), *digest_columns(F.col(text_column)))
    return digest_groups(items, keep_largest).select(
        F.col("item_id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("item_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_largest: bool = True
) -> DataFrame:
    """The documents with one row for each text, all columns unchanged.

    Rows that repeat both id and text leave one row, as do equal texts without id.
    """
    found = exact_duplicates(docs, id_column, text_column, keep_largest).where("kept")
    kept = found.select(F.col(id_column).alias("own id"), F.col("text_sha256").alias("own digest"))
    digest = text_digest(docs[text_column])
    matches = digest.eqNullSafe(kept["own digest"]) & docs[id_column].eqNullSafe(kept["own id"])
    one = docs.join(kept, matches, "left_semi").withColumn("own digest", text_digest(F.col(text_column)))
    return one.dropDuplicates([id_column, "own digest"]).drop("own digest")
