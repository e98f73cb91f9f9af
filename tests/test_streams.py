"""Streaming jobs equal their batch counterparts and resume after a stop."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from frames import assert_same_rows
from ovenline.functions.time import in_period
from ovenline.plans import jobs, streams
from ovenline.sources.tables import read_table
from ovenline.streaming import metrics, status_flow
from ovenline.streaming.sources import topic_folder_stream

DRAIN = {"availableNow": True}


def _root(scratch: str, name: str) -> str:
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def batch_orders_per_minute(spark, data_dir):
    orders = jobs.order_ingest(spark, data_dir)
    return orders.groupBy(F.date_trunc("minute", "ts").alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("double").alias("revenue")
    )


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_orders_per_minute_stream_equals_batch(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    got = streams.orders_per_minute_stream(spark, data_dir, _root(scratch, "opm")).toPandas()
    want = batch_orders_per_minute(spark, data_dir).toPandas()
    assert_same_rows(got, want, ["bucket", "orders", "revenue"])


def test_orders_per_minute_resumes_after_stop(spark, sf001, scratch):
    """Half the topic, a stop, then the rest: the stored table equals one pass over all of it."""
    feed = read_table(spark, sf001, "order_feed")
    cut = feed.approxQuantile("msg_offset", [0.5], 0.0)[0]
    topic = _root(scratch, "topic")
    feed.where(F.col("msg_offset") <= cut).write.parquet(f"{topic}/part=1")
    root = _root(scratch, "opm-restart")
    metrics.start_orders_per_minute(topic_folder_stream(spark, topic, "order_feed"), root, DRAIN).awaitTermination()
    first = metrics.read_orders_per_minute(spark, root).count()
    feed.where(F.col("msg_offset") > cut).write.parquet(f"{topic}/part=2")
    metrics.start_orders_per_minute(topic_folder_stream(spark, topic, "order_feed"), root, DRAIN).awaitTermination()
    got = metrics.read_orders_per_minute(spark, root).toPandas()
    want = batch_orders_per_minute(spark, sf001).toPandas()
    assert first > 0
    assert_same_rows(got, want, ["bucket", "orders", "revenue"])
    metrics.start_orders_per_minute(topic_folder_stream(spark, topic, "order_feed"), root, DRAIN).awaitTermination()
    assert_same_rows(metrics.read_orders_per_minute(spark, root).toPandas(), want, ["bucket", "orders", "revenue"])


def test_popular_items_stream_counts_and_error_bound(spark, sf001, scratch):
    got = streams.popular_items_stream_approx(spark, sf001, _root(scratch, "pop")).toPandas()
    lines = jobs.order_items_enrich(spark, sf001)
    exact = lines.groupBy(
        F.date_trunc("minute", "ts").alias("minute"), F.col("product_name").alias("product"),
        F.col("product_image").alias("image"),
    ).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
        F.countDistinct("order_id").alias("orders"),
    ).toPandas()
    assert_same_rows(got, exact, ["minute", "product", "image", "lines", "quantity"])
    merged = got.merge(exact, on=["minute", "product", "image"], suffixes=("", "_exact"))
    assert len(merged) == len(exact)
    assert ((merged["orders_approx"] >= 1) & (merged["orders_approx"] <= merged["lines"])).all()
    close = (merged["orders_approx"] - merged["orders"]).abs() <= 0.05 * merged["orders"]
    assert close.mean() >= 0.95


def test_complete_orders_stream_equals_batch(spark, sf001, scratch):
    got = streams.complete_orders_stream(spark, sf001, _root(scratch, "complete")).toPandas()
    want = jobs.complete_orders(spark, sf001).toPandas()
    assert_same_rows(got, want, ["id", "user_id", "created_at", "price", "items"])


def test_order_flow_outputs_match_batch(spark, sf001, scratch):
    counts = {r["output"]: r["rows"] for r in streams.order_flow_restartable(spark, sf001, _root(scratch, "flow")).collect()}
    assert counts["orders"] == jobs.order_ingest(spark, sf001).count()
    assert counts["complete_orders"] == jobs.complete_orders(spark, sf001).count()
    assert counts["status_history"] == jobs.orders_enriched_upsert(spark, sf001).count()


def test_status_stream_ends_when_the_order_stream_fails(spark, sf0001, scratch):
    """Without product changes no lines can be enriched; the status join, which runs beside, needs none."""
    data_dir, root = _root(scratch, "no-products"), _root(scratch, "flow-half")
    for name in ("order_feed", "status_feed"):
        read_table(spark, sf0001, name).coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    with pytest.raises(StreamingQueryException):
        streams.order_flow_restartable(spark, data_dir, root)
    assert not spark.streams.active
    assert status_flow.read_status_history(spark, root).count() == jobs.orders_enriched_upsert(spark, sf0001).count()
    read_table(spark, sf0001, "product_changes").write.parquet(f"{data_dir}/product_changes.parquet")
    counts = {row["output"]: row["rows"] for row in streams.order_flow_restartable(spark, data_dir, root).collect()}
    assert counts["complete_orders"] == jobs.complete_orders(spark, sf0001).count()


def test_order_stream_resumes_without_loss_or_repeats(spark, sf001, scratch):
    """The orders, lines and quarantine tables after a stop and restart equal one pass."""
    from ovenline.sources.feeds import ORDER_COLUMNS
    from ovenline.streaming import order_flow

    feed = read_table(spark, sf001, "order_feed")
    cut = feed.approxQuantile("msg_offset", [0.5], 0.0)[0]
    topic = _root(scratch, "order-topic")
    root = _root(scratch, "order-restart")
    feed.where(F.col("msg_offset") <= cut).write.parquet(f"{topic}/part=1")
    streams.run_order_flow(spark, sf001, root, windows=False, source=topic_folder_stream(spark, topic, "order_feed"))
    feed.where(F.col("msg_offset") > cut).write.parquet(f"{topic}/part=2")
    streams.run_order_flow(spark, sf001, root, windows=False, source=topic_folder_stream(spark, topic, "order_feed"))
    streams.run_order_flow(spark, sf001, root, windows=False, source=topic_folder_stream(spark, topic, "order_feed"))
    assert_same_rows(order_flow.read_orders(spark, root).select(*ORDER_COLUMNS).toPandas(),
                     jobs.order_ingest(spark, sf001).toPandas(), ORDER_COLUMNS)
    assert_same_rows(order_flow.read_order_lines(spark, root).toPandas(),
                     jobs.order_items_enrich(spark, sf001).toPandas())
    assert_same_rows(order_flow.read_order_quarantine(spark, root).toPandas(),
                     jobs.order_quarantine(spark, sf001).toPandas())


def test_position_stream_equals_batch(spark, sf001, scratch):
    root = _root(scratch, "positions")
    got = streams.delivery_status_upsert_stream(spark, sf001, root).toPandas()
    assert_same_rows(got, jobs.delivery_status_upsert(spark, sf001).toPandas())
    rejected = streams.position_quarantine_stream(spark, sf001, root).toPandas()
    assert_same_rows(rejected, jobs.position_quarantine(spark, sf001).toPandas())


@pytest.mark.parametrize("period", ["PT1M", "PT3H", "P2D"])
def test_top_sellers_equal_the_exact_ranking(spark, sf001, scratch, period):
    """Exact here: the menu is smaller than what a sketch tracks."""
    root = f"{scratch}/top-sellers"  # the first run fills it, later ones find it done
    got = streams.top_sellers_stream(spark, sf001, "2026-05-05T14:30:00Z", period, 5, root).toPandas()
    lines = jobs.order_items_enrich(spark, sf001).where(in_period(F.col("ts"), "2026-05-05T14:30:00Z", period))
    exact = lines.groupBy(F.col("product_name").alias("product")).agg(F.count("*").alias("lines"))
    want = exact.orderBy(F.desc("lines"), "product").limit(5).toPandas()
    assert got[["product", "lines"]].values.tolist() == want.values.tolist()


def test_published_lines_arrive_once_after_a_restart(spark, sf001, scratch):
    feed, topic, root = read_table(spark, sf001, "order_feed"), _root(scratch, "feed"), _root(scratch, "published")
    for part in range(2):
        feed.where(F.col("msg_offset") % 2 == part).write.parquet(f"{topic}/part={part}")
        source = topic_folder_stream(spark, topic, "order_feed")
        got = streams.published_order_lines(spark, sf001, root, source)
    got = streams.published_order_lines(spark, sf001, root, topic_folder_stream(spark, topic, "order_feed"))
    assert_same_rows(got.toPandas(), jobs.enriched_items_json(spark, sf001).toPandas(), ["key", "value"])
