"""The shared derived tables of a data folder: orders, lines, status and delivery history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenline.operators.orders import order_items_enrich
from ovenline.operators.positions import delivery_history
from ovenline.operators.products import product_versions
from ovenline.operators.statuses import orders_enriched_upsert
from ovenline.sources.feeds import order_heads as decode_heads
from ovenline.sources.feeds import order_ingest
from ovenline.sources.tables import read_table

# Default as-of time of the point-in-time queries.
DEFAULT_AS_OF = "2026-05-05T14:30:00Z"


def orders(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    return order_ingest(read_table(spark, data_dir, "order_feed"), with_arrival=with_arrival)


def order_heads(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    return decode_heads(read_table(spark, data_dir, "order_feed"), with_arrival)


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_versions(read_table(spark, data_dir, "product_changes"))


def lines(spark: SparkSession, data_dir: str, of: DataFrame | None = None) -> DataFrame:
    """Enriched lines of the orders ``of``, by default of all in the topic."""
    return order_items_enrich(orders(spark, data_dir) if of is None else of, versions(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str, of: DataFrame | None = None) -> DataFrame:
    """Status history of the orders ``of``, by default of all in the topic."""
    return orders_enriched_upsert(orders(spark, data_dir) if of is None else of, read_table(spark, data_dir, "status_feed"))


def courier_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_history(read_table(spark, data_dir, "position_feed"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_users")
