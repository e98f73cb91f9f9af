"""Streaming jobs run to completion over a data folder.

Each job streams the raw topics with an ``availableNow`` trigger into a new
folder under the checkpoint root, waits for the stream to drain and returns
the stored result table. Running the same stream again on the same folder
resumes from its checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.operators.products import product_versions
from ovenline.plans.inputs import DEFAULT_AS_OF
from ovenline.session import work_dir
from ovenline.sources.tables import read_table
from ovenline.streaming import metrics, order_flow, position_flow, publishing, status_flow, top_sellers
from ovenline.streaming.sources import feed_stream

DRAIN = {"availableNow": True}


def _changes_loader(spark: SparkSession, data_dir: str):
    return lambda: read_table(spark, data_dir, "product_changes")


def run_order_flow(spark: SparkSession, data_dir: str, root: str, windows: bool = True, enrich: bool = True,
                   source: DataFrame | None = None) -> str:
    feed = source if source is not None else feed_stream(spark, data_dir, "order_feed")
    q = order_flow.start_order_flow(spark, feed, root, _changes_loader(spark, data_dir), DRAIN, windows, enrich)
    q.awaitTermination()
    return root


def complete_orders_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Complete orders maintained from the order stream and upserted by order id."""
    root = run_order_flow(spark, data_dir, root or work_dir(spark, "complete-orders"), windows=False)
    return order_flow.read_complete_orders(spark, root)


def hopping_window_metrics_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The hopping window table maintained by the order stream."""
    root = run_order_flow(spark, data_dir, root or work_dir(spark, "windows"), enrich=False)
    return order_flow.read_windows(spark, root)


def orders_per_minute_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-minute orders and revenue maintained by a stateful stream."""
    root = root or work_dir(spark, "per-minute")
    metrics.start_orders_per_minute(feed_stream(spark, data_dir, "order_feed"), root, DRAIN).awaitTermination()
    return metrics.read_orders_per_minute(spark, root)


def popular_items_stream_approx(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per minute and product: lines, quantity and approximate distinct orders, on the stream."""
    root = root or work_dir(spark, "popular-approx")
    versions = product_versions(read_table(spark, data_dir, "product_changes"))
    metrics.start_popular_items_approx(feed_stream(spark, data_dir, "order_feed"), versions, root, DRAIN).awaitTermination()
    return metrics.read_popular_items_approx(spark, root)


def orders_enriched_upsert_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Status history kept by the incremental join of orders and status updates."""
    return status_flow.read_status_history(spark, run_status_flow(spark, data_dir, root or work_dir(spark, "status-history")))


def run_status_flow(spark: SparkSession, data_dir: str, root: str) -> str:
    feeds = [feed_stream(spark, data_dir, name) for name in ("order_feed", "status_feed")]
    status_flow.start_status_flow(*feeds, root, trigger=DRAIN).awaitTermination()
    return root


def top_sellers_stream(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT1H", k: int = 5,
                       root: str | None = None) -> DataFrame:
    """The best-selling products of a trailing period, from the sketches that the order stream keeps per minute."""
    root = run_order_flow(spark, data_dir, root or work_dir(spark, "top-sellers"), windows=False)
    return top_sellers.top_sellers(spark, order_flow.OrderFlowPaths(root).sold, as_of, period, k)


def published_order_lines(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Enriched order lines published as a stream of keyed JSON records, as a consumer of that stream stores them."""
    root = root or work_dir(spark, "published-lines")
    feed = source if source is not None else feed_stream(spark, data_dir, "order_feed")
    versions = product_versions(read_table(spark, data_dir, "product_changes"))
    publishing.start_line_publishing(feed, versions, f"{root}/topic", f"{root}/_checkpoints/publish", DRAIN).awaitTermination()
    received = publishing.keyed_stream(spark, f"{root}/topic").writeStream.format("parquet").option("path", f"{root}/received")
    received.option("checkpointLocation", f"{root}/_checkpoints/receive").trigger(**DRAIN).start().awaitTermination()
    return spark.read.schema("key string, value string").parquet(f"{root}/received")


def order_flow_restartable(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole order flow: ingest, line enrichment, complete orders, windows and the status join.

    The two streams run side by side; if one fails, the other still ends before the error is raised.
    Returns one row per stored output with its row count.
    """
    root = root or work_dir(spark, "order-flow")
    with ThreadPoolExecutor() as pool:
        flows = [pool.submit(run, spark, data_dir, root) for run in (run_order_flow, run_status_flow)]
    for flow in flows:
        flow.result()
    outputs = {
        "orders": order_flow.read_orders(spark, root),
        "complete_orders": order_flow.read_complete_orders(spark, root),
        "windows": order_flow.read_windows(spark, root),
        "late_drops": order_flow.read_late_drops(spark, root),
        "status_history": status_flow.read_status_history(spark, root),
    }
    counts = None
    for name, df in outputs.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def order_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The orders table appended by the checkpointed order stream (partitioned by ``dt``)."""
    from ovenline.sources.feeds import ORDER_COLUMNS

    root = run_order_flow(spark, data_dir, root or work_dir(spark, "orders"), windows=False, enrich=False)
    return order_flow.read_orders(spark, root).select(*ORDER_COLUMNS)


def order_quarantine_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The order quarantine table written by the order stream."""
    root = run_order_flow(spark, data_dir, root or work_dir(spark, "order-quarantine"), windows=False, enrich=False)
    return order_flow.read_order_quarantine(spark, root)


def order_items_enrich_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The enriched order-lines table appended by the order stream (partitioned by ``dt``)."""
    root = run_order_flow(spark, data_dir, root or work_dir(spark, "order-lines"), windows=False)
    return order_flow.read_order_lines(spark, root)


def run_position_flow(spark: SparkSession, data_dir: str, root: str) -> str:
    position_flow.start_position_flow(feed_stream(spark, data_dir, "position_feed"), root, DRAIN).awaitTermination()
    return root


def delivery_status_upsert_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The delivery status history appended by the checkpointed position stream."""
    root = run_position_flow(spark, data_dir, root or work_dir(spark, "delivery-status"))
    return position_flow.read_delivery_history(spark, root)


def position_quarantine_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The position quarantine table written by the position stream."""
    root = run_position_flow(spark, data_dir, root or work_dir(spark, "position-quarantine"))
    return position_flow.read_position_quarantine(spark, root)


def apply_retention_stream(spark: SparkSession, data_dir: str, as_of=None, keep="P1D", root: str | None = None) -> DataFrame:
    """Ingest the order stream into its ``dt``-partitioned table, then rewrite it keeping one day.

    The kept table holds only the ``dt`` partitions overlapping
    ``(as_of - keep, as_of]``, each rewritten with exactly the rows inside.
    """
    from ovenline.operators.dashboard import apply_retention
    from ovenline.sources.feeds import ORDER_COLUMNS
    from ovenline.sources.files import rewrite_retained

    as_of = as_of or DEFAULT_AS_OF
    root = run_order_flow(spark, data_dir, root or work_dir(spark, "retention"), windows=False, enrich=False)
    stored = order_flow.read_orders(spark, root).select(*ORDER_COLUMNS)
    out = rewrite_retained(stored, f"{root}/orders_retained", lambda t: apply_retention(t, as_of, keep))
    return spark.read.parquet(out).select(*ORDER_COLUMNS)
