"""Generic table operators on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ovenline.operators.orders import orders_from_lines
from ovenline.operators.tables import flatten_record, global_rank, latest_by_key


def test_flatten_record_names_paths_and_unnests(spark):
    df = spark.createDataFrame(
        [("o1", ("Cola", ("drinks", 1)), [1, 2]), ("o2", None, [])],
        "id string, product struct<name:string,cat:struct<name:string,rank:int>>, lines array<int>",
    )
    flat = flatten_record(df, unnest=("lines",))
    assert flat.columns == ["id", "product.name", "product.cat.name", "product.cat.rank", "lines"]
    rows = sorted(tuple(r) for r in flat.collect())
    assert rows == [("o1", "Cola", "drinks", 1, 1), ("o1", "Cola", "drinks", 1, 2), ("o2", None, None, None, None)]


def test_orders_from_lines_prices_from_catalogue(spark):
    lines = spark.createDataFrame(
        [("a", None, 1, 2, 3, 60.0), ("a", None, 0, 1, 1, 199.505), ("b", None, 0, 9, None, 1.0), ("b", None, 1, 2, 1, 60.0)],
        "order_id string, ts timestamp, line_no int, product_id bigint, quantity int, product_price double",
    )
    got = {r["id"]: r for r in orders_from_lines(lines).collect()}
    assert got["a"]["price"] == Decimal("379.51")
    assert [tuple(i) for i in got["a"]["items"]] == [("1", 1, Decimal("199.51")), ("2", 3, Decimal("60.00"))]
    assert got["b"]["price"] is None


def test_global_rank_numbers_many_rows_once_and_in_order(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("value"), F.repeat(F.lit("x"), 20).alias("text"))
    ranked = global_rank(rows, [F.col("value")])
    found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (400_000, 1, 400_000)
    later = ranked.select((F.col("rank") + 1).alias("rank"), F.col("value").alias("before"))
    assert ranked.join(later, "rank").where("value <= before").isEmpty()


def test_latest_by_key_takes_greatest_order_with_ties_broken(spark):
    df = spark.createDataFrame(
        [("k", 1, 5, "old"), ("k", 2, 1, "new"), ("k", 2, 3, "newest"), ("j", 1, 1, "only")],
        "key string, ts int, seq int, v string",
    )
    got = {r["key"]: r["v"] for r in latest_by_key(df, ["key"], ["ts", "seq"]).collect()}
    assert got == {"k": "newest", "j": "only"}
