"""Order lines, enrichment with product versions, and re-nesting."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.time import event_time, ts_lit
from ovenline.sources.feeds import ITEM_TYPE, ORDER_COLUMNS, order_facts

LINE_COLUMNS = [
    "order_id", "line_no", "ts", "dt", "product_id", "product_name", "product_category",
    "product_image", "product_price", "quantity", "line_price",
]


def explode_items(orders: DataFrame, keep: tuple[str, ...] = (), keep_empty: bool = False) -> DataFrame:
    """One row per order line with its 0-based position.

    An empty list gives no rows, or with ``keep_empty`` one row without a position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    cols = [F.col("id").alias("order_id"), "ts", "dt", *keep]
    exploded = orders.select(*cols, explode("items").alias("line_no", "item"))
    return exploded.select(
        *[c for c in exploded.columns if c not in ("item",)],
        F.col("item.product_id").alias("product_id_text"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.price").alias("line_price"),
    ).withColumn("line_no", F.col("line_no").cast("int"))


def enrich_lines_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the product version in force at each line's order time; unmatched lines drop.

    The version table is a dimension; it is broadcast only after its size is
    checked, otherwise the range join runs as a shuffle join on product id.
    """
    v = versions.select(
        F.col("product_id").alias("_pid"), "valid_from", "valid_to",
        F.col("name").alias("product_name"), F.col("category").alias("product_category"),
        F.col("image").alias("product_image"), F.col("price").alias("product_price"),
    )
    pid = F.col("product_id_text").try_cast("bigint")
    cond = (
        (pid == F.col("_pid"))
        & (F.col("valid_from") <= F.col("ts"))
        & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    )
    joined = lines.join(v, cond, "inner")
    return joined.withColumn("product_id", F.col("_pid")).drop("_pid", "valid_from", "valid_to", "product_id_text")


def order_items_enrich(orders: DataFrame, versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The enriched order-lines table."""
    lines = explode_items(orders, keep)
    return enrich_lines_as_of(lines, versions).select(*LINE_COLUMNS, *keep)


def enrich_items_current(orders: DataFrame, products_now: DataFrame, as_of) -> DataFrame:
    """Lines of orders up to ``as_of`` joined with the product table as it stands at ``as_of``."""
    lines = explode_items(orders.where(F.col("ts") <= ts_lit(as_of)))
    p = products_now.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"), F.col("image").alias("product_image"),
        F.col("price").alias("product_price"),
    )
    lines = lines.withColumn("product_id", F.col("product_id_text").try_cast("bigint"))
    return lines.join(p, "product_id", "inner").select(
        "order_id", "line_no", "ts", "product_id", "product_name", "product_category",
        "product_image", "product_price", "quantity",
    )


COMPLETE_ITEM = "array<struct<line_no:int,product:struct<id:bigint,name:string,category:string,image:string,price:double>,quantity:int>>"


def complete_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with its enriched lines nested in line order; orders without one vanish.

    Lines are produced from the orders themselves (explode, then a broadcast
    range join), so the only shuffle is the regrouping by order id; each
    group holds one order's lines.
    """
    lines = order_items_enrich(orders, versions, keep=("user_id", "price"))
    line = F.struct(
        F.col("line_no"),
        F.struct(
            F.col("product_id").alias("id"), F.col("product_name").alias("name"),
            F.col("product_category").alias("category"), F.col("product_image").alias("image"),
            F.col("product_price").alias("price"),
        ).alias("product"),
        F.col("quantity"),
    )
    grouped = lines.groupBy("order_id", "user_id", "ts", "price").agg(F.array_sort(F.collect_list(line)).alias("items"))
    return grouped.select(
        F.col("order_id").alias("id"), "user_id", F.col("ts").alias("created_at"), "price",
        F.col("items").cast(COMPLETE_ITEM).alias("items"),
    )


def enriched_items_json(lines: DataFrame) -> DataFrame:
    """Enriched lines as keyed JSON records (key = order id)."""
    value = F.to_json(
        F.struct(
            F.col("order_id").alias("orderId"),
            F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("createdAt"),
            F.struct(
                F.col("product_id").cast("string").alias("id"), F.col("product_name").alias("name"),
                F.col("product_category").alias("category"), F.col("product_image").alias("image"),
                F.col("product_price").alias("price"),
            ).alias("product"),
            F.struct(
                F.col("product_id").cast("string").alias("productId"), F.col("quantity").alias("quantity"),
                F.col("line_price").alias("price"),
            ).alias("orderItem"),
        ),
        {"ignoreNullFields": "false"},
    )
    return lines.select(F.col("order_id").alias("key"), value.alias("value"))


def order_price_audit(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Stated total versus the order's own lines and versus catalogue prices at order time."""
    lines = explode_items(orders, keep=("price",), keep_empty=True)
    lines = lines.withColumn("_line_amt", F.col("quantity") * F.col("line_price"))
    v = versions.select(F.col("product_id").alias("_pid"), "valid_from", "valid_to", F.col("price").alias("_cat_price"))
    pid = F.col("product_id_text").try_cast("bigint")
    cond = (
        (pid == F.col("_pid"))
        & (F.col("valid_from") <= F.col("ts"))
        & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    )
    priced = lines.join(v, cond, "left")
    cat_amt = F.col("quantity").cast("decimal(18,0)") * F.col("_cat_price").cast("decimal(20,6)")
    out = priced.groupBy("order_id", "price").agg(
        F.count("line_no").alias("_count"),
        F.sum("_line_amt").alias("_lines"),
        F.max(F.when(F.col("_line_amt").isNull(), 1).otherwise(0)).alias("_line_null"),
        F.sum(cat_amt).alias("_cat"),
        F.max(F.when(cat_amt.isNull(), 1).otherwise(0)).alias("_cat_null"),
    )
    line_total = F.when(F.col("_count") == 0, F.lit(0).cast("decimal(18,2)")).when(
        F.col("_line_null") == 0, F.round(F.col("_lines"), 2).cast("decimal(18,2)"))
    cat_total = F.when(F.col("_count") == 0, F.lit(0).cast("decimal(18,2)")).when(
        F.col("_cat_null") == 0, F.round(F.col("_cat"), 2).cast("decimal(18,2)"))
    out = out.select(F.col("order_id").alias("id"), "price", line_total.alias("line_total"), cat_total.alias("catalogue_total"))
    return out.withColumns({
        "price_matches_lines": F.col("price") == F.col("line_total"),
        "lines_match_catalogue": F.col("line_total") == F.col("catalogue_total"),
    })


def legacy_orders_enrich(legacy: DataFrame, versions: DataFrame) -> DataFrame:
    """Single-product orders with the product version in force at their creation time."""
    from ovenline.functions.time import event_time

    df = legacy.withColumn("created", event_time(F.col("created_at")))
    v = versions.select(
        F.col("product_id").alias("_pid"), "valid_from", "valid_to",
        F.struct(
            F.col("product_id").alias("id"), "name", "category", "price", "image"
        ).alias("product"),
    )
    cond = (
        (F.col("product_id") == F.col("_pid"))
        & (F.col("valid_from") <= F.col("created"))
        & (F.col("valid_to").isNull() | (F.col("created") < F.col("valid_to")))
    )
    out = df.join(v, cond, "left")
    return out.select(
        "msg_offset", "order_id", F.col("created").alias("created_at"), "user_id", "product_id",
        "quantity", "total", "status", "product",
    )


def attach_user_location(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each order with its customer's home coordinates; unknown users keep the order."""
    u = users.select(F.col("id").alias("_uid"), F.col("lat").alias("user_lat"), F.col("lon").alias("user_lon"), F.lit(True).alias("known_user"))
    out = orders.join(u, orders["user_id"] == u["_uid"], "left")
    return out.select(
        "id", "user_id", "delivery_lat", "delivery_lon", "user_lat", "user_lon",
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
    )


def initial_status(orders: DataFrame) -> DataFrame:
    """The first status record of every order: PLACED_ORDER at its creation time."""
    return orders.select("id", F.lit("PLACED_ORDER").alias("status"), F.col("ts").alias("updated_at"))


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """Orders built from enriched lines, each priced from the catalogue.

    Lines nest per order by number, with prices rounded half up to two
    decimals; the total is the sum of quantity times price, and null if any line lacks
    either. One shuffle regroups the lines by order.
    """
    unit = F.round(F.col("product_price").cast("decimal(38,10)"), 2).cast("decimal(18,2)")
    priced = lines.select("order_id", "ts", "line_no", F.col("product_id").cast("string").alias("product_id"), "quantity", unit.alias("price"))
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(28,2)")
    item = F.struct("line_no", "product_id", "quantity", "price")
    grouped = priced.groupBy("order_id").agg(
        F.min("ts").alias("created_at"), F.array_sort(F.collect_list(item)).alias("lines"),
        F.sum(amount).alias("total"), F.count_if(amount.isNull()).alias("unpriced"),
    )
    items = F.transform("lines", lambda line: F.struct(line["product_id"].alias("product_id"), line["quantity"].alias("quantity"), line["price"].alias("price")))
    return grouped.select(
        F.col("order_id").alias("id"), "created_at", items.alias("items"),
        F.when(F.col("unpriced") == 0, F.col("total")).cast("decimal(18,2)").alias("price"),
    )


def migrated_orders(legacy: DataFrame, users: DataFrame) -> DataFrame:
    """Single-product orders of the older producer as rows of the orders table.

    Of several records of an order the earliest arrival with a readable time counts. The order goes to
    the customer's home, which is null for unknown customers. A price per item is null if the total is or nothing was ordered.
    """
    readable = legacy.withColumn("ts", event_time("created_at")).where("ts IS NOT NULL AND order_id IS NOT NULL")
    first = F.min_by(
        F.struct("user_id", "ts", "product_id", "quantity", "total", "msg_offset"), F.struct("msg_time", "msg_offset")
    ).alias("w")
    total = F.col("total").try_cast("decimal(24,10)")
    cents = lambda value: F.round(value, 2).cast("decimal(18,2)")
    line = F.struct(
        F.col("product_id").cast("string").alias("product_id"), "quantity",
        cents(F.try_divide(total, F.col("quantity"))).alias("price"),
    )
    homes = users.select(F.col("id").alias("user_id"), F.col("lat").alias("delivery_lat"), F.col("lon").alias("delivery_lon"))
    orders = readable.groupBy(F.col("order_id").alias("id")).agg(first).select("id", "w.*").select(
        "id", "user_id", "ts", cents(total).alias("price"), F.array(line).cast(ITEM_TYPE).alias("items"), "msg_offset"
    )
    return order_facts(orders.join(homes, "user_id", "left")).select(*ORDER_COLUMNS)


def line_repairs(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Order lines that must be inserted, deleted or updated for the stored ones to become the right ones."""
    key, compared = ["order_id", "line_no"], ["product_name", "product_category", "product_image", "product_price"]
    side = lambda lines, name: lines.select(*key, F.struct("dt", *compared).alias(name))
    both = side(stored, "old").join(side(right, "new"), key, "full")
    changed = reduce(or_, (~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in compared))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(changed, "update")
    return both.withColumn("action", action).where("action IS NOT NULL").select(
        *key, F.coalesce("new.dt", "old.dt").alias("dt"), "action",
        F.col("old.product_price").alias("stored_price"), F.col("new.product_price").alias("right_price"),
    )
