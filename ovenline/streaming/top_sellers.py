"""Best-selling products of any trailing period, from small sketches kept per minute.

The order stream stores one sketch of the products sold for every minute and
batch. Sketches merge, so the ranking of an hour or a day reads a few kilobytes a minute
instead of the order lines. Counts are exact as long as no period sells more different
products than a sketch tracks; beyond that each may be off by up to the number of
lines divided by three quarters of the tracked products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.functions.time import in_period
from ovenline.streaming.store import read_batches

TRACKED = 1024
SKETCH = "struct<sketch:binary,maxItemsTracked:int,itemDataType:string,itemDataTypeDDL:string>"
SCHEMA = f"minute timestamp, sold {SKETCH}, batch bigint"


def end_of_minute(ts: Column) -> Column:
    """The whole minute at or after a time, so that periods ending on whole minutes are whole sketches."""
    return F.timestamp_micros((F.ceil(F.unix_micros(ts) / 60_000_000) * 60_000_000).cast("long"))


def minute_sketches(lines: DataFrame) -> DataFrame:
    """One sketch of product names per minute."""
    sold = F.expr(f"approx_top_k_accumulate(product_name, {TRACKED})").alias("sold")
    return lines.where("product_name IS NOT NULL").groupBy(end_of_minute(F.col("ts")).alias("minute")).agg(sold)


def top_sellers(spark: SparkSession, path: str, as_of, period="PT1H", k: int = 5) -> DataFrame:
    """The ``k`` products with the most order lines in the period up to the whole minute ``as_of``."""
    stored = read_batches(spark, path, SCHEMA).where(in_period(F.col("minute"), as_of, period))
    merged = stored.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sold, {TRACKED}), {TRACKED})").alias("top"))
    # Equal counts rank by name.
    ranked = F.expr(
        "slice(array_sort(top, (a, b) -> CASE WHEN a.count <> b.count THEN int(sign(b.count - a.count)) "
        f"WHEN a.item < b.item THEN -1 WHEN a.item > b.item THEN 1 ELSE 0 END), 1, {k})"
    )
    rows = merged.select(F.posexplode(ranked).alias("at", "entry"))
    return rows.select((F.col("at") + 1).alias("rank"), F.col("entry.item").alias("product"), F.col("entry.count").alias("lines"))
