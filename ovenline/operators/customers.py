"""Customers registered under several ids, and what to suggest to each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.operators.dashboard import email_key, revenue
from ovenline.session import stored

#: Pairs of products that fit into every task, at about 60 bytes each.
MOST_BROADCAST_PAIRS = 1_000_000
PROFILE = ["first_name", "last_name", "residence", "lat", "lon"]


def master_ids(users: DataFrame) -> DataFrame:
    """Every user id with its ``master_id``, the smallest id registered with the same email.

    Users without an email stand for themselves.
    """
    # No email key begins with a line break, so those without one get a key each and spread over all tasks.
    key = F.coalesce("email_key", F.concat(F.lit("\n"), "id")).alias("key")
    keyed = users.select("id", email_key().alias("email_key")).select("id", "email_key", key)
    masters = keyed.groupBy("key").agg(F.min("id").alias("master_id"))
    return keyed.join(masters, "key").select("id", "master_id", "email_key")


def with_master_ids(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """Orders under the master id of their customer; unknown customers keep their id."""
    known = masters.select(F.col("id").alias("user_id"), "master_id")
    master = F.coalesce("master_id", "user_id")
    return orders.join(known, "user_id", "left").withColumn("user_id", master).select(*orders.columns)


def merge_users(users: DataFrame, masters: DataFrame, master_orders: DataFrame) -> DataFrame:
    """One row per customer: all ids, the latest profile, and the orders of all ids."""
    latest = F.max_by(F.struct(*PROFILE), F.struct("updated_at", "id"))
    merged = users.select("id", "updated_at", *PROFILE).join(masters, "id").groupBy("master_id").agg(
        F.array_sort(F.collect_list("id")).alias("ids"), F.first("email_key").alias("email_key"), latest.alias("profile")
    )
    credit = master_orders.groupBy(F.col("user_id").alias("master_id")).agg(
        F.count(F.lit(1)).alias("orders"), revenue().alias("revenue")
    )
    return merged.join(credit, "master_id", "left").select(
        "master_id", "ids", "email_key", "profile.*",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def recommend_products(purchases: DataFrame, pairs: DataFrame, on_sale: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` products on sale that a user never bought, most often bought with what they did buy.

    ``purchases`` holds distinct (user_id, product_id) rows, ``pairs`` the orders that two products share.
    """
    one = pairs.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), "orders_together")
    other = pairs.select(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id"), "orders_together")
    names = on_sale.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    partners = stored(one.unionAll(other).join(names, "product_id"))
    if partners.count() <= MOST_BROADCAST_PAIRS:
        partners = F.broadcast(partners)
    # With the partners at hand a user's rows stay in one task, so their many pairs are summed up without a shuffle.
    baskets = purchases.groupBy("user_id").agg(F.collect_set("product_id").alias("basket"))
    pairs_of_users = baskets.select("user_id", "basket", F.explode("basket").alias("bought")).join(partners, "bought")
    candidates = pairs_of_users.where(~F.array_contains("basket", F.col("product_id"))).groupBy(
        "user_id", "product_id", "product_name"
    ).agg(F.sum("orders_together").alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "product_id", "product_name", "score")
