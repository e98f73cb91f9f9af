"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pair_affinity(lines: DataFrame) -> DataFrame:
    """For each pair of products bought together, the orders holding both and each alone.

    An order has few distinct products, so its pairs are spread out inside the
    task and counted there before the shuffle on the pair.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    singles = baskets.select(F.explode("products").alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("orders"))
    firsts = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a = singles.select(F.col("p").alias("product_a"), F.col("orders").alias("orders_a"))
    b = singles.select(F.col("p").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )
