"""Recovery of rejected orders whose creation time another topic knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.operators.tables import earliest_by_key
from ovenline.sources.feeds import ORDER_COLUMNS, decode_orders, order_facts, status_versions


def recover_orders(rejected: DataFrame, status_feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders rejected for their creation time alone, dated by their first PLACED_ORDER status.

    Of several records of an order the earliest arrival counts. Orders that are in
    ``orders`` already, have no such status or no valid customer stay out.
    """
    columns = ["id", "user_id", "price", "items", "delivery_lat", "delivery_lon", "msg_time", "msg_offset"]
    undated = decode_orders(rejected).where("reason = 'bad_created_at' AND user_id IS NOT NULL").select(*columns)
    first = earliest_by_key(undated, ["id"], ["msg_time", "msg_offset"]).join(orders.select("id"), "id", "left_anti")
    placed = status_versions(status_feed).where("status = 'PLACED_ORDER'").groupBy("id").agg(F.min("ts").alias("ts"))
    return order_facts(first.join(placed, "id")).select(*ORDER_COLUMNS)


def without_orders(rejected: DataFrame, recovered: DataFrame) -> DataFrame:
    """The rejected records except all those of recovered orders; records without a readable id stay."""
    ids = decode_orders(rejected, ("id", "createdAt", "userId", "price")).select("msg_offset", "id")
    gone = ids.join(recovered.select("id"), "id", "left_semi").select("msg_offset")
    return rejected.join(gone, "msg_offset", "left_anti")
