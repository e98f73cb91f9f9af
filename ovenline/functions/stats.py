"""Exact rank percentiles computed from value histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_percentiles(df: DataFrame, group_cols: list[str], value: str, percents: dict[str, float],
                     bin_width: float = 1.0) -> DataFrame:
    """Per group, the element at zero-based index ``floor(n * p / 100)`` of the sorted values.

    Exact, in two passes over histograms so that no task ever orders a whole
    group:

    1. values are counted per (group, value), and those counts per coarse bin
       of ``bin_width``; a running sum over each group's bins (one row per
       non-empty bin) finds the bin holding every wanted rank and the number
       of values before it;
    2. only the value counts inside those bins are ordered, to pick the
       element at the wanted rank.

    With values in seconds at millisecond precision a bin holds at most a
    thousand distinct values, whatever the number of rows.
    """
    keys = list(group_cols)
    fine = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    fine = fine.withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)).cast("long"))
    coarse = fine.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_bc"))
    run = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = coarse.withColumn("_bend", F.sum("_bc").over(run)).withColumn("_n", F.sum("_bc").over(Window.partitionBy(*keys)))
    coarse = coarse.withColumn("_bstart", F.col("_bend") - F.col("_bc"))
    wanted = F.array(*(
        F.struct(F.lit(name).alias("_p"), F.floor(F.col("_n") * F.lit(p) / F.lit(100)).alias("_idx"))
        for name, p in percents.items()
    ))
    targets = coarse.select(*keys, "_bin", "_bstart", "_bend", F.inline(wanted))
    targets = targets.where((F.col("_bstart") <= F.col("_idx")) & (F.col("_idx") < F.col("_bend")))
    picked = fine.join(targets.select(*keys, "_bin", "_bstart", "_p", "_idx"), [*keys, "_bin"])
    inside = Window.partitionBy(*keys, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = picked.withColumn("_end", F.col("_bstart") + F.sum("_c").over(inside))
    picked = picked.where((F.col("_end") - F.col("_c") <= F.col("_idx")) & (F.col("_idx") < F.col("_end")))
    aggs = [F.max(F.when(F.col("_p") == name, F.col(value))).alias(name) for name in percents]
    return picked.groupBy(*keys).agg(*aggs)
