"""Status history and current state of every order, kept by an incremental join of two topics.

One stream reads orders and status updates. Winning orders and known
status versions are stored by order, in buckets of their ids, so each micro-batch
meets everything that arrived before it, however long ago: nothing is too
late. A batch rewrites the buckets it touches, appends the status versions
that are new or belong to an order that changed, and brings the view of current orders up to
date. All four tables change in one step that also names the batch, so a stop
midway changes nothing and a replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenline.operators.statuses import HISTORY_COLUMNS, JOIN_WINDOW, join_order_statuses
from ovenline.operators.tables import latest_by_key
from ovenline.sources.feeds import ITEM_TYPE, decode_orders, decode_statuses
from ovenline.sources.table_store import TableStore

BUCKETS = 16

SCHEMAS = {
    "known_orders": f"id string, user_id bigint, ts timestamp, price decimal(18,2), items {ITEM_TYPE}, "
    "msg_time timestamp, msg_offset bigint, bucket int",
    "known_statuses": "id string, status string, ts timestamp, seq bigint, bucket int",
    "status_history": f"id string, user_id bigint, status string, items {ITEM_TYPE}, price decimal(18,2), "
    "ts timestamp, seq bigint, revision bigint, dt date",
    "current_orders": "id string, user_id bigint, status string, price decimal(18,2), ts timestamp, seq bigint, bucket int",
}
PARTITIONS = {"known_orders": "bucket", "known_statuses": "bucket", "status_history": "dt", "current_orders": "bucket"}


def status_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, f"{root}/status_tables", SCHEMAS, PARTITIONS)


def bucket_of(order_id: Column) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(BUCKETS)).cast("int").alias("bucket")


def merge_orders(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The earliest arrival of every order; ``fresh`` where that is a new one.

    Rows are dealt by order alone, as the join with the statuses needs them.
    """
    both = known.withColumn("fresh", F.lit(False)).unionByName(arrived.withColumn("fresh", F.lit(True)))
    rest = [name for name in both.columns if name != "id"]
    first = F.min_by(F.struct(*rest), F.struct("msg_time", "msg_offset", "fresh")).alias("first")
    return both.groupBy("id").agg(first).select("id", "first.*")


def merge_statuses(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Every status version with its lowest offset; ``fresh`` where the batch brought that.

    Rows are dealt by order alone, as the join with the orders needs them.
    """
    both = known.withColumn("fresh", F.lit(False)).unionByName(arrived.withColumn("fresh", F.lit(True))).repartition("id")
    first = F.min(F.struct("seq", "fresh")).alias("first")
    return both.groupBy("id", "bucket", "status", "ts").agg(first).select("id", "bucket", "status", "ts", "first.*")


class StatusBatchWriter:
    """The ``foreachBatch`` function of the status stream."""

    def __init__(self, store: TableStore, within: dt.timedelta):
        self.store, self.within = store, within

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        now = store.version()
        if now.batches.get("statuses", -1) >= batch_id:
            return
        orders = decode_orders(batch.where("topic = 'orders'")).where("reason IS NULL").select(
            "id", "user_id", "ts", "price", "items", "msg_time", "msg_offset", bucket_of(F.col("id"))
        ).persist()
        statuses = decode_statuses(batch.where("topic = 'statuses'")).where("reason IS NULL").select(
            "id", "status", "ts", F.col("msg_offset").alias("seq"), bucket_of(F.col("id"))
        ).persist()
        try:
            touched = [row["bucket"] for row in orders.select("bucket").union(statuses.select("bucket")).distinct().collect()]
            if touched:
                store.commit(*self.changes(orders, statuses, touched, now, batch_id), batches={"statuses": batch_id})
        finally:
            orders.unpersist()
            statuses.unpersist()

    def changes(self, orders: DataFrame, statuses: DataFrame, touched: list[int], now, batch_id: int) -> list:
        store = self.store
        known_orders = merge_orders(store.read("known_orders", touched, now), orders).persist()
        known_statuses = merge_statuses(store.read("known_statuses", touched, now), statuses).persist()
        # Joined anew for each table: both sides lie by order already, and stored rows would repeat an order for each status.
        marked = join_order_statuses(
            known_orders.drop("bucket").withColumnRenamed("fresh", "new_order"),
            known_statuses.drop("bucket").withColumnRenamed("fresh", "new_status"),
            self.within, keep=("new_order", "new_status"),
        )
        try:
            news = marked.where("new_order OR new_status").withColumn("revision", F.lit(batch_id).cast("long"))
            current = latest_by_key(marked.select("id", "user_id", "status", "price", "ts", "seq"), ["id"], ["ts", "seq"])
            return [
                store.append("status_history", news),
                store.replace("current_orders", self.spread(current.withColumn("bucket", bucket_of(F.col("id")))), touched, now),
                store.replace("known_orders", self.spread(known_orders), touched, now),
                store.replace("known_statuses", self.spread(known_statuses), touched, now),
            ]
        finally:
            known_orders.unpersist()
            known_statuses.unpersist()

    @staticmethod
    def spread(rows: DataFrame) -> DataFrame:
        """Rows dealt by bucket, so that each bucket is written as one file."""
        return rows.repartition("bucket")


def start_status_flow(order_feed: DataFrame, status_feed: DataFrame, root: str, within: dt.timedelta = JOIN_WINDOW,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the checkpointed stream that keeps the status tables below ``root``."""
    topics = order_feed.withColumn("topic", F.lit("orders")).unionByName(
        status_feed.withColumn("topic", F.lit("statuses")), allowMissingColumns=True
    )
    writer = StatusBatchWriter(status_store(order_feed.sparkSession, root), within)
    q = topics.writeStream.foreachBatch(writer).option("checkpointLocation", f"{root}/_checkpoints/statuses")
    return q.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its current status, as stored."""
    return status_store(spark, root).read("current_orders").drop("bucket")


def read_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table: one row per (id, status, ts), with the flag of the current one.

    An order that turned out to have an earlier copy has its versions appended anew; the newest counts.
    """
    store = status_store(spark, root)
    now = store.version()
    # Dealt by order once, the rows lie right for both the versions and the join.
    rows = store.read("status_history", version=now).repartition("id")
    newest = F.max("revision").over(Window.partitionBy("id", "status", "ts"))
    rows = rows.withColumn("newest", newest).where("revision = newest")
    current = store.read("current_orders", version=now).select("id", F.struct("ts", "seq").alias("latest"))
    is_current = F.coalesce(F.struct("ts", "seq") == F.col("latest"), F.lit(False))
    return rows.join(current, "id", "left").withColumn("is_current", is_current).select(*HISTORY_COLUMNS)
