"""Keyed JSON records published as a stream of text files, and read back as one.

Every file holds ``key: {json}`` lines. The writer logs which files a batch
finished, and readers follow that log, so neither a stop nor a replayed batch
loses or repeats a record. Any storage that Spark writes to can carry the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenline.operators.orders import enriched_items_json, order_items_enrich
from ovenline.streaming.metrics import valid_orders_stream
from ovenline.streaming.store import prefer_rocksdb_state


def start_keyed_sink(records: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append (key, value) records of a stream to the topic folder."""
    lines = records.select(F.concat_ws(": ", "key", "value").alias("value"))
    q = lines.writeStream.format("text").option("path", topic).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def keyed_stream(spark: SparkSession, topic: str) -> DataFrame:
    """The (key, value) records of a topic folder as a stream."""
    parts = F.split("value", r":\s*", 2)
    return spark.readStream.text(topic).where(F.trim("value") != "").select(parts[0].alias("key"), parts[1].alias("value"))


def start_line_publishing(feed: DataFrame, versions: DataFrame, topic: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publish the enriched lines of every new order, keyed by order."""
    prefer_rocksdb_state(feed.sparkSession)
    orders = valid_orders_stream(feed).withColumn("dt", F.to_date("ts"))
    return start_keyed_sink(enriched_items_json(order_items_enrich(orders, versions)), topic, checkpoint, trigger)
