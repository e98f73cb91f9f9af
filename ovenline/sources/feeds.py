"""Decoding of the raw topics into typed rows, with a reason for every rejected record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenline.functions.time import event_time

# Order lifecycle statuses in their normal sequence.
LIFECYCLE = (
    "PLACED_ORDER",
    "ORDER_CONFIRMED",
    "BEING_PREPARED",
    "BEING_COOKED",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
)

# Every field is read as text first: producers send numbers both quoted and bare.
ORDER_FIELDS = ("id", "createdAt", "userId", "price", "items", "deliveryLat", "deliveryLon")
HEAD_FIELDS = ORDER_FIELDS[:4]
ORDER_ITEMS = T.ArrayType(
    T.StructType([T.StructField(n, T.StringType()) for n in ("productId", "quantity", "price")])
)

ITEM_TYPE = "array<struct<product_id:string,quantity:int,price:decimal(18,2)>>"

ORDER_COLUMNS = [
    "id", "user_id", "ts", "price", "items", "products_ordered", "total_quantity",
    "delivery_lat", "delivery_lon", "dt", "msg_offset",
]

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def money(text: Column) -> Column:
    """Decimal text rounded half up to two places; null when not a number."""
    return F.round(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")


def payload_schema(fields: tuple[str, ...]) -> T.StructType:
    """The payload as member ``p`` of an object that ends with ``end``."""
    payload = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    return T.StructType([T.StructField("p", payload), T.StructField("end", T.IntegerType())])


def decode_orders(feed: DataFrame, fields: tuple[str, ...] = ORDER_FIELDS) -> DataFrame:
    """Every order record with its typed fields and ``reason`` (null when valid).

    ``fields`` may leave out the lines and the delivery point, which then are
    neither parsed nor returned. The JSON reader accepts text behind an object,
    so the payload is wrapped in one that can only be read to its end if the
    payload is a whole object and nothing else.

    Reasons, first applicable: null_payload, malformed, missing_id,
    bad_created_at, bad_user_id.
    """
    wrapped = F.from_json(F.concat(F.lit('{"p":'), "payload", F.lit(',"end":1}')), payload_schema(fields))
    # A filter on ``reason`` would otherwise be pushed below this projection
    # with the parse substituted into the predicate once per field it reads;
    # the payload is parsed once when it comes out of a one-element generator,
    # which predicates on its output cannot pass.
    df = feed.select("msg_offset", "msg_key", "msg_time", "payload", F.explode(F.array(wrapped)).alias("w"))
    df = df.withColumn("j", F.when(F.col("w.end") == 1, F.col("w.p"))).drop("w")
    ts = event_time(F.col("j.createdAt"))
    user_id = F.when(F.col("j.userId").rlike(INTEGER_TEXT), F.col("j.userId").try_cast("bigint"))
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(F.col("j").isNull(), "malformed")
        .when(F.col("j.id").isNull(), "missing_id")
        .when(ts.isNull(), "bad_created_at")
        .when(user_id.isNull(), "bad_user_id")
    )
    head = df.select(
        "msg_offset", "msg_key", "msg_time", "payload", "j",
        reason.alias("reason"),
        F.col("j.id").alias("id"),
        user_id.alias("user_id"),
        ts.alias("ts"),
        money(F.col("j.price")).alias("price"),
    )
    if "items" not in fields:
        return head.drop("j")
    raw_items = F.from_json(F.col("j.items"), ORDER_ITEMS)
    items = F.transform(
        raw_items,
        lambda x: F.struct(
            x["productId"].alias("product_id"),
            x["quantity"].try_cast("int").alias("quantity"),
            money(x["price"]).alias("price"),
        ),
    ).cast(ITEM_TYPE)
    return head.select(
        *(name for name in head.columns if name != "j"),
        items.alias("items"),
        F.col("j.deliveryLat").try_cast("double").alias("delivery_lat"),
        F.col("j.deliveryLon").try_cast("double").alias("delivery_lon"),
    )


def order_facts(decoded: DataFrame) -> DataFrame:
    """Derived order columns: line count, total quantity and UTC date.

    A total beyond the range of its column is null.
    """
    return decoded.withColumns({
        "products_ordered": F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")),
        "total_quantity": F.aggregate(
            F.coalesce(F.col("items"), F.array().cast(ITEM_TYPE)), F.lit(0).cast("bigint"),
            lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)),
        ).try_cast("int"),
        "dt": F.to_date("ts"),
    })


def order_ingest(feed: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The orders table: one row per valid order id, the earliest arrival winning.

    Deduplication is a partially aggregated ``min_by`` on (msg_time,
    msg_offset), so re-sends are removed without sorting whole partitions.
    """
    valid = decode_orders(feed).where(F.col("reason").isNull())
    payload_cols = ["user_id", "ts", "price", "items", "delivery_lat", "delivery_lon", "msg_offset", "msg_time"]
    win = F.min_by(F.struct(*payload_cols), F.struct("msg_time", "msg_offset")).alias("w")
    orders = valid.groupBy("id").agg(win).select("id", "w.*")
    orders = order_facts(orders)
    cols = ORDER_COLUMNS + (["msg_time"] if with_arrival else [])
    return orders.select(*cols)


def order_heads(feed: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The orders table without lines and delivery point, for figures over many orders."""
    valid = decode_orders(feed, HEAD_FIELDS).where(F.col("reason").isNull())
    columns = ["user_id", "ts", "price", "msg_offset"] + (["msg_time"] if with_arrival else [])
    first = F.min_by(F.struct(*columns), F.struct("msg_time", "msg_offset")).alias("w")
    return valid.groupBy("id").agg(first).select("id", "w.*").withColumn("dt", F.to_date("ts"))


def order_quarantine(feed: DataFrame) -> DataFrame:
    """Order records that yield no valid order, with the first reason that applies."""
    return decode_orders(feed).where(F.col("reason").isNotNull()).select(
        "msg_offset", "msg_key", "msg_time", "payload", "reason"
    )


def normalized_status(status: Column) -> Column:
    return F.upper(F.trim(status))


def decode_statuses(status_feed: DataFrame) -> DataFrame:
    """Status records with order id, normalised status, parsed time and ``reason`` (null when usable)."""
    st = normalized_status(F.col("status"))
    ts = event_time(F.col("updated_at"))
    reason = F.when(st.isNull() | ~st.isin(*LIFECYCLE), "bad_status").when(ts.isNull(), "bad_time")
    return status_feed.select(
        "msg_offset", "msg_key", "msg_time",
        F.col("order_id").alias("raw_order_id"),
        F.col("status").alias("raw_status"),
        "updated_at",
        F.coalesce(F.col("order_id"), F.col("msg_key")).alias("id"),
        st.alias("status"),
        ts.alias("ts"),
        reason.alias("reason"),
    )


def status_versions(status_feed: DataFrame) -> DataFrame:
    """One row per (order id, status, time); ``seq`` is the lowest offset among its copies."""
    ok = decode_statuses(status_feed).where(F.col("reason").isNull())
    return ok.groupBy("id", "status", "ts").agg(F.min("msg_offset").alias("seq"))


def decode_positions(position_feed: DataFrame) -> DataFrame:
    """Courier fixes with parsed time and coordinates and ``reason`` (null when usable).

    Reasons, first applicable: bad_time, bad_coordinates, null_island.
    """
    ts = event_time(F.col("updated_at"))
    lat = F.when(F.col("delivery_lat").rlike(DECIMAL_TEXT), F.col("delivery_lat").try_cast("double"))
    lon = F.when(F.col("delivery_lon").rlike(DECIMAL_TEXT), F.col("delivery_lon").try_cast("double"))
    reason = (
        F.when(ts.isNull(), "bad_time")
        .when(lat.isNull() | lon.isNull(), "bad_coordinates")
        .when((lat == 0) & (lon == 0), "null_island")
    )
    return position_feed.select(
        "msg_offset", "msg_time", "order_id", "updated_at",
        F.col("delivery_lat").alias("raw_lat"), F.col("delivery_lon").alias("raw_lon"),
        F.col("status"), ts.alias("ts"), lat.alias("lat"), lon.alias("lon"), reason.alias("reason"),
    )
