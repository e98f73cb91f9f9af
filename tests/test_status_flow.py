"""The status stream over several batches equals the batch job, whatever comes late or twice."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from ovenline.operators.statuses import HISTORY_COLUMNS, current_order_state, join_order_statuses, orders_enriched_upsert
from ovenline.plans import streams
from ovenline.sources.feeds import order_ingest
from ovenline.sources.tables import read_table
from ovenline.streaming import status_flow
from ovenline.streaming.sources import FEED_SCHEMAS, topic_folder_stream

DRAIN = {"availableNow": True}
SHOWN = [name for name in HISTORY_COLUMNS if name != "items"]


class Topics:
    """Two topic folders that grow part by part, with the stream run after each part."""

    def __init__(self, spark, root):
        self.spark, self.root, self.parts = spark, root, 0
        self.feeds = {name: spark.createDataFrame([], FEED_SCHEMAS[name]) for name in ("order_feed", "status_feed")}

    def arrive(self, orders, statuses):
        self.parts += 1
        for name, rows in (("order_feed", orders), ("status_feed", statuses)):
            rows.write.parquet(f"{self.root}/{name}/part={self.parts}")
            self.feeds[name] = self.feeds[name].unionByName(rows.select(*self.feeds[name].columns))
        self.run()

    def run(self):
        streams = [topic_folder_stream(self.spark, f"{self.root}/{name}", name) for name in self.feeds]
        status_flow.start_status_flow(*streams, self.root, trigger=DRAIN).awaitTermination()

    def check(self):
        wanted = orders_enriched_upsert(order_ingest(self.feeds["order_feed"]), self.feeds["status_feed"])
        got = status_flow.read_status_history(self.spark, self.root)
        assert_same_rows(got.toPandas(), wanted.toPandas(), HISTORY_COLUMNS)
        current = status_flow.read_current_orders(self.spark, self.root)
        assert_same_rows(current.toPandas(), current_order_state(wanted, "2100-01-01T00:00:00Z").toPandas())


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_three_batches_and_a_restart_equal_the_batch_job(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    topics = Topics(spark, f"{scratch}/status-{uuid.uuid4().hex[:8]}")
    orders, statuses = (read_table(spark, data_dir, name) for name in topics.feeds)
    for part in range(3):  # offsets dealt in turn: orders and their statuses arrive in different batches
        topics.arrive(orders.where(F.col("msg_offset") % 3 == part), statuses.where(F.col("msg_offset") % 3 == 2 - part))
    topics.check()
    number = status_flow.status_store(spark, topics.root).version().number
    topics.run()
    assert status_flow.status_store(spark, topics.root).version().number == number


def test_late_statuses_and_differing_copies(spark, scratch):
    """Made-up records: a status half a day late, and an earlier copy of an order with another price."""
    day = dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc)
    order = '{"id": "a", "createdAt": "2026-05-04T10:00:00", "userId": 7, "price": %s, "items": []}'
    topics = Topics(spark, f"{scratch}/late-{uuid.uuid4().hex[:8]}")

    def arrive(orders, statuses):
        topics.arrive(
            spark.createDataFrame([(o, "a", day + dt.timedelta(seconds=s), order % p) for o, s, p in orders], FEED_SCHEMAS["order_feed"]),
            spark.createDataFrame(
                [(o, "a", day + dt.timedelta(seconds=s), "a", status, time) for o, s, status, time in statuses],
                FEED_SCHEMAS["status_feed"],
            ),
        )

    arrive([], [(1, 60, "PLACED_ORDER", "2026-05-04T10:00:00")])
    assert status_flow.read_current_orders(spark, topics.root).count() == 0
    arrive([(5, 50, 20)], [])
    topics.check()
    arrive([(9, 90, 99)], [(2, 46_800, "DELIVERED", "2026-05-04T11:00:00"), (3, 70, "DELIVERED", "2026-05-04T13:00:00")])
    topics.check()
    arrive([(4, 10, 10)], [(0, 80, "DELIVERED", "2026-05-04T11:00:00")])
    topics.check()
    current = status_flow.read_current_orders(spark, topics.root).first()
    assert (current["status"], float(current["price"]), current["seq"]) == ("DELIVERED", 10.0, 0)


def test_history_is_dealt_out_once_when_read(spark, sf0001, scratch):
    """The rows carry whole orders, so each further shuffle moves the largest table again."""
    root = streams.run_status_flow(spark, sf0001, f"{scratch}/dealt-{uuid.uuid4().hex[:8]}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = status_flow.read_status_history(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # the history and the current orders


def test_orders_and_statuses_are_dealt_out_once_each(spark):
    """Both are dealt by order, so joining them moves neither again."""
    orders = spark.range(3).selectExpr(
        "string(id) id", "id user_id", "timestamp_seconds(id) ts", "array(id) items", "timestamp_seconds(id) msg_time", "id msg_offset", "0 bucket"
    )
    statuses = spark.range(3).selectExpr("string(id) id", "'DELIVERED' status", "timestamp_seconds(id) ts", "id seq", "0 bucket")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        joined = join_order_statuses(
            status_flow.merge_orders(orders, orders).select("id", "user_id", "ts", "items"),
            status_flow.merge_statuses(statuses, statuses).select("id", "status", "ts", "seq"),
        )
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
