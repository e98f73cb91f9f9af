"""The order page: one nested row per order, and its product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.operators.tables import latest_by_key, rank_within


def order_products(lines: DataFrame, ids=None, k: int = 20) -> DataFrame:
    """An order's lines by position with catalogue price and image, at most ``k`` per order."""
    s = lines if ids is None else lines.where(F.col("order_id").isin(list(ids)))
    ranked = rank_within(s, ["order_id"], [F.col("line_no").asc()], k)
    return ranked.select(
        "order_id", "line_no", F.col("product_name").alias("product"), F.col("product_price").alias("price"),
        F.col("product_image").alias("image"), "quantity",
    )


def order_details(orders: DataFrame, lines: DataFrame, history: DataFrame, positions: DataFrame,
                  statuses_k: int = 50, products_k: int = 20) -> DataFrame:
    """Customer, destination, status history, products and current courier position per order.

    Each child table is reduced to one row per order id first (bounded lists
    of at most ``k`` entries), then joined to the orders; all joins share the
    same hash partitioning on the id.
    """
    h = rank_within(history, ["id"], [F.col("ts").desc(), F.col("seq").desc()], statuses_k)
    st = h.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("ts", "seq", "status")), asc=False).alias("_s"))
    st = st.select("id", F.transform("_s", lambda x: F.struct(x["ts"].alias("ts"), x["status"].alias("status"))).alias("statuses"))
    p = rank_within(lines, ["order_id"], [F.col("line_no").asc()], products_k)
    pr = p.groupBy(F.col("order_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "product_name", "product_price", "product_image", "quantity"))).alias("_p")
    )
    pr = pr.select("id", F.transform("_p", lambda x: F.struct(
        x["product_name"].alias("product"), x["product_price"].alias("price"),
        x["product_image"].alias("image"), x["quantity"].alias("quantity"),
    )).alias("products"))
    cur = latest_by_key(positions.select("id", "delivery_lat", "delivery_lon", "ts", "seq"), ["id"], ["ts", "seq"])
    cur = cur.select("id", F.struct("delivery_lat", "delivery_lon", "ts").alias("delivery_status"))
    out = orders.select("id", "user_id", "delivery_lat", "delivery_lon")
    out = out.join(st, "id", "left").join(pr, "id", "left").join(cur, "id", "left")
    st_type = "array<struct<ts:timestamp,status:string>>"
    pr_type = "array<struct<product:string,price:double,image:string,quantity:int>>"
    return out.select(
        "id", "user_id", "delivery_lat", "delivery_lon",
        F.coalesce(F.col("statuses"), F.array().cast(st_type)).alias("statuses"),
        F.coalesce(F.col("products"), F.array().cast(pr_type)).alias("products"),
        "delivery_status",
    )
