"""Product suggestions for customers."""

import re

from ovenline.operators.customers import recommend_products


def test_pairs_of_a_customer_are_summed_without_a_shuffle(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "user_id long, product_id long")
    pairs = spark.createDataFrame(
        [(1, 2, 9), (1, 3, 2), (2, 3, 4), (2, 4, 6), (3, 5, 8)], "product_a long, product_b long, orders_together long"
    )
    on_sale = spark.createDataFrame([(i, f"p{i}") for i in (1, 2, 3, 4)], "id long, name string")
    found = recommend_products(bought, pairs, on_sale, 5)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 3, "p3", 6), (1, 2, 4, "p4", 6), (2, 1, 2, "p2", 4), (2, 2, 1, "p1", 2)
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, product_id", plan)
