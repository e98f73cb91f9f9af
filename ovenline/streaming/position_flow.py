"""The courier position stream: delivery status history and rejected fixes.

One checkpointed query reads the position topic. Each micro-batch decodes
the fixes, writes the rejected ones to the position quarantine table and
appends the usable ones to the history table partitioned by ``dt``. Both go
to the batch's own partition, so a replayed batch replaces its earlier
attempt. Reading the history merges identical fixes (lowest offset wins) and
marks each order's current fix, so copies split over batches or restarts
leave the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenline.functions.geo import point
from ovenline.operators.positions import DELIVERY_COLUMNS
from ovenline.operators.tables import mark_latest
from ovenline.sources.feeds import decode_positions
from ovenline.streaming.store import prefer_rocksdb_state, read_batches, write_batch

FIX_SCHEMA = "id string, delivery_lat double, delivery_lon double, status string, ts timestamp, seq bigint, dt date, batch bigint"
REJECT_SCHEMA = (
    "msg_offset bigint, order_id string, updated_at string, delivery_lat string, delivery_lon string, "
    "reason string, batch bigint"
)


def start_position_flow(position_feed: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the checkpointed position stream writing below ``root``."""
    spark = position_feed.sparkSession
    prefer_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_positions(batch).persist()
        try:
            rejected = decoded.where(F.col("reason").isNotNull()).select(
                "msg_offset", "order_id", "updated_at", F.col("raw_lat").alias("delivery_lat"),
                F.col("raw_lon").alias("delivery_lon"), "reason",
            )
            write_batch(rejected, f"{root}/position_quarantine", batch_id)
            fixes = decoded.where(F.col("reason").isNull()).select(
                F.col("order_id").alias("id"), F.col("lat").alias("delivery_lat"), F.col("lon").alias("delivery_lon"),
                "status", "ts", F.col("msg_offset").alias("seq"), F.to_date("ts").alias("dt"),
            )
            write_batch(fixes, f"{root}/delivery_history", batch_id, ("dt",))
        finally:
            decoded.unpersist()

    q = position_feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/positions")
    return q.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_delivery_history(spark: SparkSession, root: str) -> DataFrame:
    """The delivery status history: identical fixes merged, ``is_current`` on each order's latest fix."""
    raw = read_batches(spark, f"{root}/delivery_history", FIX_SCHEMA)
    merged = raw.groupBy("id", "ts", "delivery_lat", "delivery_lon", "status").agg(F.min("seq").alias("seq"))
    history = merged.select(
        "id", "delivery_lat", "delivery_lon", "status",
        point(F.col("delivery_lon"), F.col("delivery_lat")).alias("location"),
        "ts", "seq", F.to_date("ts").alias("dt"),
    )
    return mark_latest(history, ["id"], ["ts", "seq"]).select(*DELIVERY_COLUMNS)


def read_position_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/position_quarantine", REJECT_SCHEMA).drop("batch")
