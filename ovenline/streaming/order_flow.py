"""The order stream: ingest, quarantine, enriched lines, complete orders and hopping windows.

One checkpointed query reads the orders topic. Each micro-batch

1. decodes the records and writes the rejected ones to the quarantine table,
2. keeps each order's earliest arrival that is not already stored (an
   anti-join on the stored order ids; re-sends are dropped),
3. appends the new orders to the orders table partitioned by ``dt``,
4. enriches their lines with the product versions, re-nests complete orders
   and adds a sketch of the products sold in each minute,
5. advances the stream time and writes window deltas and late drops.

Each output goes to the batch's own partition, so a replayed batch replaces
its earlier attempt and the stored tables never hold duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenline.operators.orders import complete_orders, order_items_enrich
from ovenline.operators.products import product_versions
from ovenline.operators.tables import earliest_by_key
from ovenline.operators.windows import stream_time, window_drops
from ovenline.sources.feeds import ORDER_COLUMNS, decode_orders, order_facts
from ovenline.streaming.store import read_batches, write_batch, prefer_rocksdb_state
from ovenline.streaming.top_sellers import minute_sketches

ORDERS_SCHEMA = (
    "id string, user_id bigint, ts timestamp, price decimal(18,2), "
    "items array<struct<product_id:string,quantity:int,price:decimal(18,2)>>, products_ordered int, "
    "total_quantity int, delivery_lat double, delivery_lon double, msg_offset bigint, msg_time timestamp, "
    "dt date, batch bigint"
)
LINES_SCHEMA = (
    "order_id string, line_no int, ts timestamp, product_id bigint, product_name string, "
    "product_category string, product_image string, product_price double, quantity int, "
    "line_price decimal(18,2), dt date, batch bigint"
)
DELTA_SCHEMA = "window bigint, orders bigint, revenue decimal(28,2), batch bigint"
MAX_SCHEMA = "max_ts timestamp, batch bigint"


@dataclass
class OrderFlowPaths:
    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/order_quarantine"

    @property
    def lines(self) -> str:
        return f"{self.root}/order_lines"

    @property
    def sold(self) -> str:
        return f"{self.root}/sold_per_minute"

    @property
    def complete(self) -> str:
        return f"{self.root}/complete_orders"

    @property
    def window_deltas(self) -> str:
        return f"{self.root}/window_deltas"

    @property
    def stream_max(self) -> str:
        return f"{self.root}/stream_max"

    @property
    def late_drops(self) -> str:
        return f"{self.root}/late_drops"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/orders"


class OrderBatchWriter:
    """The ``foreachBatch`` function of the order stream."""

    def __init__(self, spark: SparkSession, paths: OrderFlowPaths, product_changes_loader, hop="PT1S",
                 size="PT1M", grace="PT1M", windows: bool = True, enrich: bool = True):
        self.spark = spark
        self.paths = paths
        self.load_changes = product_changes_loader
        self.size, self.hop, self.grace = size, hop, grace
        self.windows = windows
        self.enrich = enrich

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, p = self.spark, self.paths
        decoded = decode_orders(batch).persist()
        try:
            bad = decoded.where(F.col("reason").isNotNull()).select("msg_offset", "msg_key", "msg_time", "payload", "reason")
            write_batch(bad, p.quarantine, batch_id)
            valid = decoded.where(F.col("reason").isNull()).select(
                "id", "user_id", "ts", "price", "items", "delivery_lat", "delivery_lon", "msg_offset", "msg_time"
            )
            new = order_facts(earliest_by_key(valid, ["id"], ["msg_time", "msg_offset"]))
            stored = read_batches(spark, p.orders, ORDERS_SCHEMA, before=batch_id)
            if stored is not None:
                new = new.join(stored.select("id"), "id", "left_anti")
            write_batch(new.select(*ORDER_COLUMNS[:-2], "msg_offset", "msg_time", "dt"), p.orders, batch_id, ("dt",))
        finally:
            decoded.unpersist()
        orders = read_batches(spark, p.orders, ORDERS_SCHEMA).where(F.col("batch") == batch_id).drop("batch")
        if self.enrich:
            versions = product_versions(self.load_changes())
            write_batch(order_items_enrich(orders, versions), p.lines, batch_id, ("dt",))
            write_batch(complete_orders(orders, versions), p.complete, batch_id)
            lines = read_batches(spark, p.lines, LINES_SCHEMA).where(F.col("batch") == batch_id)
            write_batch(minute_sketches(lines), p.sold, batch_id)
        if self.windows:
            self._windows(orders, batch_id)

    def _windows(self, orders: DataFrame, batch_id: int) -> None:
        spark, p = self.spark, self.paths
        prior = read_batches(spark, p.stream_max, MAX_SCHEMA, before=batch_id)
        prior_max = prior.agg(F.unix_micros(F.max("max_ts"))).first()[0] if prior is not None else None
        arrivals = orders.select("id", "ts", "price", "msg_offset", "msg_time")
        timed = stream_time(arrivals, ["msg_time", "msg_offset"], prior_max=prior_max).persist()
        try:
            d = window_drops(timed, self.size, self.hop, self.grace)
            counted = d.where(F.col("_lo") <= F.col("_hi"))
            agg = counted.groupBy("_lo", "_hi").agg(
                F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("price"), F.lit(0))).alias("r")
            )
            deltas = agg.select(F.explode(F.sequence("_lo", "_hi")).alias("window"), "n", "r").groupBy("window").agg(
                F.sum("n").alias("orders"), F.sum("r").cast("decimal(28,2)").alias("revenue")
            )
            write_batch(deltas, p.window_deltas, batch_id)
            drops = d.where(F.col("dropped_windows") > 0).select("id", "msg_offset", "ts", "stream_time", "dropped_windows")
            write_batch(drops, p.late_drops, batch_id)
            top = timed.agg(F.max("stream_time").alias("max_ts"))
            if prior_max is not None:
                top = top.select(F.greatest(F.col("max_ts"), F.timestamp_micros(F.lit(prior_max))).alias("max_ts"))
            write_batch(top, p.stream_max, batch_id)
        finally:
            timed.unpersist()


def start_order_flow(spark: SparkSession, orders_stream: DataFrame, root: str, product_changes_loader,
                     trigger: dict | None = None, windows: bool = True, enrich: bool = True) -> StreamingQuery:
    """Start the checkpointed order stream writing below ``root``.

    ``product_changes_loader`` returns the current product change table; it
    is called in every micro-batch so product changes are seen as they land.
    ``trigger`` defaults to processing every few seconds; tests use
    ``{"availableNow": True}``.
    """
    prefer_rocksdb_state(spark)
    paths = OrderFlowPaths(root)
    writer = OrderBatchWriter(spark, paths, product_changes_loader, windows=windows, enrich=enrich)
    q = orders_stream.writeStream.foreachBatch(writer).option("checkpointLocation", paths.checkpoint)
    q = q.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return q.start()


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    df = read_batches(spark, OrderFlowPaths(root).orders, ORDERS_SCHEMA)
    return df.select(*ORDER_COLUMNS)


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The enriched order-lines table appended by the stream."""
    from ovenline.operators.orders import LINE_COLUMNS

    return read_batches(spark, OrderFlowPaths(root).lines, LINES_SCHEMA).select(*LINE_COLUMNS)


def read_order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = "msg_offset bigint, msg_key string, msg_time timestamp, payload string, reason string, batch bigint"
    return read_batches(spark, OrderFlowPaths(root).quarantine, schema).drop("batch")


def read_complete_orders(spark: SparkSession, root: str) -> DataFrame:
    from ovenline.operators.orders import COMPLETE_ITEM

    schema = f"id string, user_id bigint, created_at timestamp, price decimal(18,2), items {COMPLETE_ITEM}, batch bigint"
    df = read_batches(spark, OrderFlowPaths(root).complete, schema)
    return df.drop("batch")


def read_windows(spark: SparkSession, root: str, hop="PT1S", size="PT1M") -> DataFrame:
    """The window table: per window the sum of its deltas over all batches."""
    from ovenline.functions.time import to_timedelta

    hop_ms = int(to_timedelta(hop).total_seconds() * 1000)
    size_ms = int(to_timedelta(size).total_seconds() * 1000)
    d = read_batches(spark, OrderFlowPaths(root).window_deltas, DELTA_SCHEMA)
    w = d.groupBy("window").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("double").alias("revenue"))
    return w.select(
        F.timestamp_millis(F.col("window") * hop_ms).alias("window_start"),
        F.timestamp_millis(F.col("window") * hop_ms + size_ms).alias("window_end"),
        "orders", "revenue",
    )


def read_late_drops(spark: SparkSession, root: str) -> DataFrame:
    schema = "id string, msg_offset bigint, ts timestamp, stream_time timestamp, dropped_windows int, batch bigint"
    return read_batches(spark, OrderFlowPaths(root).late_drops, schema).drop("batch")
