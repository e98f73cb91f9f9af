"""Generic table operators: latest row per key, current flags, global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenline.session import stored


def latest_by_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared in turn).

    An aggregate with partial aggregation, so a key holding a large share of
    the rows is combined inside each task before the shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def earliest_by_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_cols``."""
    cols = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*cols), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def mark_latest(df: DataFrame, keys: list[str], order_cols: list[str], flag: str = "is_current") -> DataFrame:
    """Add ``flag``: true on the row of each key with the greatest ``order_cols``.

    The winners are found by a partially aggregated ``max`` and joined back on
    the key together with the order columns, so a hot key is spread over many
    tasks by the extra join columns. ``keys + order_cols`` must be unique.
    """
    top = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_top"))
    top = top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in order_cols], F.lit(True).alias(flag))
    out = df.join(top, on=keys + order_cols, how="left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*df.columns, flag)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` without moving them into one partition.

    Rows are range-partitioned, sorted and stored; each row's position is its
    offset inside its partition plus the row count of the partitions before it,
    taken from a table with one row per partition. Storing matters: range
    partitioning samples its boundaries, so a second evaluation could count
    other partitions than those that are numbered.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = stored(ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    out = tagged.join(F.broadcast(counts.select("_pid", "_before", "_first")), "_pid")
    out = out.withColumn(rank_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return out.drop("_pid", "_mid", "_before", "_first")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rank rows inside each key by ``order`` and keep ranks ``1..k`` (all when ``k`` is None).

    With a limit Spark plans a per-task group limit before the shuffle, so a
    hot key does not ship all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank; a per-task top-k, then a merge."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def flatten_record(df: DataFrame, delimiter: str = ".", unnest: tuple[str, ...] = ()) -> DataFrame:
    """Nested struct fields as top-level columns named by their path, e.g. ``product.name``.

    Columns named in ``unnest`` are arrays exploded first (one row per
    element, rows with an empty or null array kept with nulls), then
    flattened like the rest. A plain projection: no shuffle.
    """
    from pyspark.sql import types as T

    for name in unnest:
        df = df.withColumn(name, F.explode_outer(name))

    def leaves(dtype, path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from leaves(f.dataType, path + [f.name])
        else:
            yield path

    cols = []
    for field in df.schema.fields:
        for path in leaves(field.dataType, [field.name]):
            col = F.col(path[0])
            for part in path[1:]:
                col = col.getField(part)
            cols.append(col.alias(delimiter.join(path)))
    return df.select(*cols)
