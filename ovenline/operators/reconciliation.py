"""An outcome for every record of the live topics, to show that nothing gets lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.operators.statuses import JOIN_WINDOW
from ovenline.sources.feeds import decode_orders, decode_positions, decode_statuses, order_heads

ACCEPTED, REJECTED, REPEATED = "accepted", "rejected", "repeated"


def daily(feed: str, outcomes: DataFrame) -> DataFrame:
    """Counts per day from rows of (day, accepted, rejected, records)."""
    counts = outcomes.groupBy("day").agg(*(F.sum(name).cast("long").alias(name) for name in ("records", ACCEPTED, REJECTED)))
    return counts.select(
        F.lit(feed).alias("feed"), "day", "records", ACCEPTED, REJECTED,
        (F.col("records") - F.col(ACCEPTED) - F.col(REJECTED)).alias(REPEATED),
    )


def outcomes(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Mark the records whose offset is among ``accepted`` (``won``); ``reason`` marks the rejected ones."""
    marked = records.join(accepted.select(F.col("won").alias("msg_offset"), F.lit(1).alias(ACCEPTED)), "msg_offset", "left")
    return marked.select(
        "day", "records", F.coalesce(ACCEPTED, F.lit(0)).alias(ACCEPTED), F.col("reason").isNotNull().cast("int").alias(REJECTED)
    )


def day() -> Column:
    return F.to_date("msg_time").alias("day")


def order_outcomes(feed: DataFrame) -> DataFrame:
    decoded = decode_orders(feed, ("id", "createdAt", "userId", "price"))
    first = F.min(F.struct("msg_time", "msg_offset"))["msg_offset"].alias("won")
    return outcomes(
        decoded.select("msg_offset", day(), "reason", F.lit(1).alias("records")),
        decoded.where("reason IS NULL").groupBy("id").agg(first),
    )


def status_outcomes(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """A status counts as accepted if it is the first of its version and within reach of its order.

    Rows that repeat an offset are one record with several copies.
    """
    columns = ["id", "status", "ts", "reason", "msg_time"]
    record = F.first(F.struct(*columns)).alias("r")
    once = decode_statuses(feed).groupBy("msg_offset").agg(record, F.count("*").alias("records")).select("msg_offset", "records", "r.*")
    placed = orders.select("id", F.col("ts").alias("placed"))
    near = F.abs(F.unix_millis("ts") - F.unix_millis("placed")) <= int(JOIN_WINDOW.total_seconds() * 1000)
    known = once.join(placed, "id", "left").withColumn("reason", F.coalesce("reason", F.when(near, None).otherwise("no_order")))
    return outcomes(
        known.select("msg_offset", day(), "reason", "records"),
        known.where("reason IS NULL").groupBy("id", "status", "ts").agg(F.min("msg_offset").alias("won")),
    )


def position_outcomes(feed: DataFrame) -> DataFrame:
    decoded = decode_positions(feed)
    fixes = decoded.where("reason IS NULL").groupBy("order_id", "ts", "lat", "lon", "status")
    return outcomes(
        decoded.select("msg_offset", day(), "reason", F.lit(1).alias("records")), fixes.agg(F.min("msg_offset").alias("won"))
    )


def feed_reconciliation(order_feed: DataFrame, status_feed: DataFrame, position_feed: DataFrame) -> DataFrame:
    """Records per topic and UTC day of arrival, and how many supply a row, are set aside or repeat others."""
    found = {
        "orders": order_outcomes(order_feed),
        "statuses": status_outcomes(status_feed, order_heads(order_feed)),
        "positions": position_outcomes(position_feed),
    }
    return reduce(DataFrame.unionByName, (daily(name, rows) for name, rows in found.items()))
