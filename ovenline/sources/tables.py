"""Reading the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenline.session import ensure_utc

# Raw input tables of the shop, one Parquet file each.
RAW_TABLES = (
    "order_feed",
    "status_feed",
    "position_feed",
    "product_changes",
    "shop_users",
    "legacy_order_feed",
    "product_pages",
    "sitemap_docs",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; timestamps are interpreted in UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
