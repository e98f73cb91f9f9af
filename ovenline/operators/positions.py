"""Courier positions: delivery status history, latest position, tracks and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.geo import SHOP_LAT, SHOP_LON, haversine_m, point
from ovenline.functions.time import seconds_between, ts_lit
from ovenline.operators.tables import latest_by_key, mark_latest
from ovenline.sources.feeds import decode_positions

DELIVERY_COLUMNS = ["id", "delivery_lat", "delivery_lon", "status", "location", "ts", "seq", "dt", "is_current"]


def delivery_history(position_feed: DataFrame) -> DataFrame:
    """Usable fixes, identical fixes merged into the one with the lowest offset (no current flag)."""
    ok = decode_positions(position_feed).where(F.col("reason").isNull())
    merged = ok.groupBy(F.col("order_id").alias("id"), "ts", F.col("lat").alias("delivery_lat"),
                        F.col("lon").alias("delivery_lon"), "status").agg(F.min("msg_offset").alias("seq"))
    return merged.select(
        "id", "delivery_lat", "delivery_lon", "status",
        point(F.col("delivery_lon"), F.col("delivery_lat")).alias("location"),
        "ts", "seq", F.to_date("ts").alias("dt"),
    )


def delivery_status_upsert(position_feed: DataFrame) -> DataFrame:
    """The delivery status history with ``is_current`` on each order's latest fix.

    The current flag comes from a partially aggregated maximum joined back on
    (id, ts, seq), so the stuck tracker's order is spread over many tasks.
    """
    return mark_latest(delivery_history(position_feed), ["id"], ["ts", "seq"]).select(*DELIVERY_COLUMNS)


def position_quarantine(position_feed: DataFrame) -> DataFrame:
    """Position records rejected by the delivery status job, with the first reason."""
    bad = decode_positions(position_feed).where(F.col("reason").isNotNull())
    return bad.select(
        "msg_offset", "order_id", "updated_at", F.col("raw_lat").alias("delivery_lat"),
        F.col("raw_lon").alias("delivery_lon"), "reason",
    )


def delivery_position(history: DataFrame, requested: DataFrame, as_of, default=(SHOP_LAT, SHOP_LON)) -> DataFrame:
    """Latest fix at ``as_of`` per requested order id, else the default position.

    ``requested`` holds one column ``order_id``.
    """
    h = history.where(F.col("ts") <= ts_lit(as_of)).select("id", "delivery_lat", "delivery_lon", "ts", "seq")
    last = latest_by_key(h, ["id"], ["ts", "seq"])
    out = requested.join(last, requested["order_id"] == last["id"], "left")
    has = F.col("id").isNotNull()
    return out.select(
        "order_id",
        F.when(has, F.col("delivery_lat")).otherwise(F.lit(default[0])).alias("delivery_lat"),
        F.when(has, F.col("delivery_lon")).otherwise(F.lit(default[1])).alias("delivery_lon"),
        F.when(has, F.col("ts")).alias("ts"),
        has.alias("has_position"),
    )


def _consecutive_pairs(history: DataFrame, bucket: str) -> DataFrame:
    """Consecutive fixes of each order as (from, to) pairs, sorted by ts then seq.

    Fixes are split into time buckets per order, so an order that holds a
    large share of all fixes is spread over many tasks. Pairs inside a bucket
    come from a window; the pair across two buckets joins the last fix of one
    non-empty bucket with the first fix of the next, found on a table with one
    row per (order, bucket).
    """
    fx = history.select("id", "ts", "seq", "delivery_lat", "delivery_lon", "status")
    fx = fx.withColumn("_b", F.date_trunc(bucket, "ts"))
    w = Window.partitionBy("id", "_b").orderBy("ts", "seq")
    inner = fx.select(
        "id",
        F.lag("ts").over(w).alias("from_ts"), F.lag("delivery_lat").over(w).alias("from_lat"),
        F.lag("delivery_lon").over(w).alias("from_lon"),
        F.col("ts").alias("to_ts"), F.col("delivery_lat").alias("to_lat"), F.col("delivery_lon").alias("to_lon"),
    ).where(F.col("from_ts").isNotNull())
    ends = fx.groupBy("id", "_b").agg(
        F.min_by(F.struct("ts", "delivery_lat", "delivery_lon"), F.struct("ts", "seq")).alias("first"),
        F.max_by(F.struct("ts", "delivery_lat", "delivery_lon"), F.struct("ts", "seq")).alias("last"),
    )
    wb = Window.partitionBy("id").orderBy("_b")
    ends = ends.withColumn("_prev", F.lag("last").over(wb)).where(F.col("_prev").isNotNull())
    across = ends.select(
        "id",
        F.col("_prev.ts").alias("from_ts"), F.col("_prev.delivery_lat").alias("from_lat"),
        F.col("_prev.delivery_lon").alias("from_lon"),
        F.col("first.ts").alias("to_ts"), F.col("first.delivery_lat").alias("to_lat"),
        F.col("first.delivery_lon").alias("to_lon"),
    )
    pairs = inner.unionByName(across)
    return pairs.withColumn(
        "distance_m", haversine_m(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon"))
    )


def courier_track_distance(history: DataFrame, bucket: str = "minute") -> DataFrame:
    """Per delivery: fixes, first and last time, haversine distance travelled, delivered flag."""
    per_id = history.groupBy("id").agg(
        F.count(F.lit(1)).alias("fixes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.coalesce(F.col("status") == "DELIVERED", F.lit(False))).alias("delivered"),
    )
    dist = _consecutive_pairs(history, bucket).groupBy("id").agg(F.sum("distance_m").alias("_d"))
    out = per_id.join(dist, "id", "left")
    return out.select("id", "fixes", "first_ts", "last_ts", F.coalesce(F.col("_d"), F.lit(0.0)).alias("distance_m"), "delivered")


def courier_speed_anomalies(history: DataFrame, max_kmh: float = 200.0, bucket: str = "minute") -> DataFrame:
    """Consecutive fixes whose implied speed exceeds ``max_kmh``; equal times give no row."""
    pairs = _consecutive_pairs(history, bucket)
    gap = seconds_between(F.col("to_ts"), F.col("from_ts"))
    pairs = pairs.withColumn("_gap", gap).where(F.col("_gap") > 0)
    pairs = pairs.withColumn("speed_kmh", F.col("distance_m") / F.col("_gap") * F.lit(3.6))
    return pairs.where(F.col("speed_kmh") > max_kmh).select("id", "from_ts", "to_ts", "distance_m", "speed_kmh")
