"""Batch-keyed Parquet tables written by micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider itself.

    The default provider holds every key of the state in the JVM heap; RocksDB
    keeps it in native memory and local disk, checkpointed to the shared
    checkpoint folder, so state can outgrow the heap.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, "", DEFAULT_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into its own ``batch`` partition, replacing a previous attempt."""
    out = df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
    (
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch").parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a written table, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame | None:
    """All stored batches (or those before ``before``); None when nothing was written yet."""
    if not table_exists(spark, path):
        return None
    df = spark.read.schema(schema).parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df
