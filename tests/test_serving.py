"""The stored serving tables: compaction, recovery and the dashboard read from them."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from ovenline.operators import statuses
from ovenline.plans import jobs, serving
from ovenline.sources.tables import read_table


def new_root(scratch: str) -> str:
    return f"{scratch}/serving-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_compaction_keeps_every_row(spark, request, scratch, folder):
    data_dir, root = request.getfixturevalue(folder), new_root(scratch)
    first = serving.compact_serving_tables(spark, data_dir, root).toPandas()
    store = serving.serving_store(spark, root)
    sources = {
        "orders": jobs.order_ingest, "order_items_enriched": jobs.order_items_enrich,
        "orders_enriched": jobs.orders_enriched_upsert, "deliveryStatuses": jobs.delivery_status_upsert,
    }
    for name, job in sources.items():
        wanted = job(spark, data_dir)
        assert_same_rows(store.read(name).toPandas(), wanted.toPandas())
        days = wanted.groupBy("dt").agg(F.count("*").alias("rows")).toPandas()
        assert_same_rows(first[first["table_name"] == name][["dt", "rows"]], days)
    assert (first["files_after"] == 1).all() and (first["files_before"] > 1).any()
    number = store.version().number
    again = serving.compact_serving_tables(spark, data_dir, root).toPandas()
    assert (again["files_before"] == again["files_after"]).all() and store.version().number == number


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_recovered_orders_move_once(spark, request, scratch, folder):
    data_dir, root = request.getfixturevalue(folder), new_root(scratch)
    recovered = serving.replay_quarantined_orders(spark, data_dir, root)
    store = serving.serving_store(spark, root)
    ids = {row["id"] for row in recovered.collect()}
    orders = jobs.order_ingest(spark, data_dir)
    assert ids and orders.where(F.col("id").isin(list(ids))).isEmpty()
    assert store.read("orders").count() == orders.count() + len(ids)
    before = jobs.order_quarantine(spark, data_dir).withColumn("id", F.get_json_object("payload", "$.id"))
    left = before.where(F.col("id").isNull() | ~F.col("id").isin(list(ids))).drop("id")
    assert_same_rows(store.read("order_quarantine").toPandas(), left.toPandas())
    assert serving.replay_quarantined_orders(spark, data_dir, root).isEmpty()


def test_status_versions_are_sorted_without_their_orders(spark, sf0001, monkeypatch):
    sorted_columns, mark = [], statuses.mark_current
    monkeypatch.setattr(statuses, "mark_current", lambda rows: sorted_columns.append(rows.columns) or mark(rows))
    orders, feed = jobs.order_ingest(spark, sf0001), read_table(spark, sf0001, "status_feed")
    found = statuses.stored_orders_enriched(orders, feed)
    assert "items" not in sorted_columns[0]
    assert_same_rows(found.toPandas(), statuses.orders_enriched_upsert(orders, feed).toPandas())


def test_a_later_refresh_builds_nothing(spark, sf0001, scratch):
    root = new_root(scratch)
    serving.dashboard_refresh(spark, sf0001, root=root).collect()
    store = serving.serving_store(spark, root)
    number = store.version().number
    later = serving.dashboard_refresh(spark, "no such folder", "2026-05-05T15:00:00Z", root)
    assert store.version().number == number
    count = later.where("panel = 'kpi_deltas' AND measure = 'orders'").first()["value"]
    assert count == jobs.kpi_deltas(spark, sf0001, "2026-05-05T15:00:00Z").first()["orders"]
    assert all(root in path for path in later.inputFiles())
