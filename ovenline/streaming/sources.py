"""Streaming readers of the raw topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.session import ensure_utc
from ovenline.sources.tables import table_path

# Declared schemas of the raw topics as stored files; streams never infer.
FEED_SCHEMAS = {
    "order_feed": "msg_offset bigint, msg_key string, msg_time timestamp, payload string",
    "status_feed": "msg_offset bigint, msg_key string, msg_time timestamp, order_id string, status string, updated_at string",
    "position_feed": (
        "msg_offset bigint, msg_time timestamp, order_id string, updated_at string, "
        "delivery_lat string, delivery_lon string, status string"
    ),
}


def feed_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic stored as Parquet files.

    ``source`` is a data folder with the table ``<name>.parquet``, a single
    file or a folder of part files.
    """
    # Spark streams a single file only when it is named by a pattern.
    pattern = table_path(source, name).removesuffix(".parquet") + "[.]parquet"
    return topic_folder_stream(spark, pattern, name, max_files_per_trigger)


def topic_folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder whose files all belong to one topic (any file name)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_order_feed(spark: SparkSession, servers: str, topic: str = "orders", starting: str = "earliest") -> DataFrame:
    """The orders topic read from Kafka, shaped like the stored feed (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic).option("startingOffsets", starting).load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("payload"),
    )
