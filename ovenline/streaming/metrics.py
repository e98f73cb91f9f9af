"""Stateful streaming aggregations upserted into stored tables.

Spark keeps the aggregation state in the checkpoint; every micro-batch
emits only the groups it changed (update mode) and those rows are appended
to the batch's partition. The table is read back as the latest row per
group, so replays and restarts leave it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenline.operators.orders import explode_items, enrich_lines_as_of
from ovenline.operators.tables import latest_by_key
from ovenline.sources.feeds import decode_orders
from ovenline.streaming.store import prefer_rocksdb_state, read_batches, write_batch


def valid_orders_stream(feed: DataFrame) -> DataFrame:
    """Decoded valid orders of a feed stream, each order id once (state kept in the checkpoint)."""
    valid = decode_orders(feed).where(F.col("reason").isNull())
    return valid.select("id", "user_id", "ts", "price", "items", "msg_offset", "msg_time").dropDuplicates(["id"])


def _upsert_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def start_orders_per_minute(feed: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Order count and revenue per minute, every valid order counted however late."""
    prefer_rocksdb_state(feed.sparkSession)
    orders = valid_orders_stream(feed)
    agg = orders.groupBy(F.date_trunc("minute", "ts").alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue_dec")
    )
    q = agg.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{root}/minutes"))
    q = q.option("checkpointLocation", f"{root}/_checkpoints/minutes")
    return q.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_orders_per_minute(spark: SparkSession, root: str) -> DataFrame:
    schema = "bucket timestamp, orders bigint, revenue_dec decimal(28,2), batch bigint"
    rows = read_batches(spark, f"{root}/minutes", schema)
    latest = latest_by_key(rows, ["bucket"], ["batch"])
    return latest.select("bucket", "orders", F.col("revenue_dec").cast("double").alias("revenue"))


def start_popular_items_approx(feed: DataFrame, versions: DataFrame, root: str, trigger: dict | None = None,
                               rsd: float = 0.02) -> StreamingQuery:
    """Per minute and product: exact lines and quantity, approximate distinct orders (HyperLogLog).

    ``rsd`` 0.02 keeps 4096 registers per group, so 5 % is two and a half
    standard errors while each group's sketch stays a few kilobytes.
    """
    prefer_rocksdb_state(feed.sparkSession)
    orders = valid_orders_stream(feed).withColumn("dt", F.to_date("ts"))
    lines = enrich_lines_as_of(explode_items(orders), versions)
    agg = lines.groupBy(
        F.date_trunc("minute", "ts").alias("minute"), F.col("product_name").alias("product"),
        F.col("product_image").alias("image"),
    ).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
        F.approx_count_distinct("order_id", rsd).alias("orders_approx"),
    )
    # No product has more orders than lines, so an estimate above them is cut back.
    agg = agg.withColumn("orders_approx", F.least("orders_approx", "lines"))
    q = agg.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{root}/popular"))
    q = q.option("checkpointLocation", f"{root}/_checkpoints/popular")
    return q.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_popular_items_approx(spark: SparkSession, root: str) -> DataFrame:
    schema = "minute timestamp, product string, image string, lines bigint, quantity bigint, orders_approx bigint, batch bigint"
    rows = read_batches(spark, f"{root}/popular", schema)
    keys = ["minute", "product", "image"]
    latest = latest_by_key(rows, keys, ["batch"])
    return latest.select(*keys, "lines", "quantity", "orders_approx")
