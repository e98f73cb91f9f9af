"""Dashboard queries over the orders and order-lines tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.time import in_period, shop_local, to_timedelta, to_utc_datetime
from ovenline.operators.tables import top_k


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("orders"))


def recent_order_count(orders: DataFrame, as_of, period="PT2M") -> DataFrame:
    """Orders in ``(as_of - period, as_of]`` and whether there are any."""
    n = orders.where(in_period(F.col("ts"), as_of, period)).agg(F.count(F.lit(1)).alias("orders"))
    return n.select("orders", (F.col("orders") > 0).alias("has_orders"))


def revenue(col="price"):
    """Sum of a decimal money column as double; decimals keep the sum independent of partitioning."""
    return F.sum(col).cast("double")


def period_overview(orders: DataFrame, as_of, period="PT1M") -> DataFrame:
    """Counts and revenue of the current and the previous period in one scan."""
    cur = in_period(F.col("ts"), as_of, period)
    prev = in_period(F.col("ts"), as_of, period, offset=to_timedelta(period))
    scan = orders.where(cur | prev)
    return scan.agg(
        F.count_if(cur).alias("events_1min"),
        F.count_if(prev).alias("events_1min_2min"),
        F.coalesce(F.sum(F.when(cur, F.col("price"))).cast("double"), F.lit(0.0)).alias("total_1min"),
        F.coalesce(F.sum(F.when(prev, F.col("price"))).cast("double"), F.lit(0.0)).alias("total_1min_2min"),
    )


def kpi_deltas(overview: DataFrame) -> DataFrame:
    """Orders, revenue and average order value with their change from the previous period."""
    orders, rev = F.col("events_1min"), F.col("total_1min")
    p_orders, p_rev = F.col("events_1min_2min"), F.col("total_1min_2min")
    avg = F.when(orders > 0, rev / orders)
    p_avg = F.when(p_orders > 0, p_rev / p_orders)
    return overview.select(
        orders.alias("orders"), rev.alias("revenue"), avg.alias("avg_order_value"),
        F.when(p_orders > 0, orders - p_orders).alias("orders_delta"),
        F.when(p_rev > 0, rev - p_rev).alias("revenue_delta"),
        F.when(p_avg.isNotNull() & (p_avg > 0), avg - p_avg).alias("avg_delta"),
    )


def orders_time_series(orders: DataFrame, as_of, period="PT1H", grain: str = "minute", limit: int = 60) -> DataFrame:
    """Count and revenue per non-empty bucket of the trailing period, newest ``limit`` buckets."""
    s = orders.where(in_period(F.col("ts"), as_of, period))
    agg = s.groupBy(F.date_trunc(grain, "ts").alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), revenue().alias("revenue")
    )
    top = agg.orderBy(F.col("bucket").desc()).limit(limit)
    return top.select("bucket", F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("bucket_text"), "orders", "revenue")


def series_to_long(series: DataFrame) -> DataFrame:
    """(bucket, orders, revenue) to (bucket, variable, value)."""
    wide = series.select("bucket", F.col("orders").cast("double").alias("orders"), F.col("revenue").cast("double").alias("revenue"))
    return wide.unpivot("bucket", ["orders", "revenue"], "variable", "value")


def mark_open_bucket(long: DataFrame) -> DataFrame:
    """Flag complete buckets (before the latest) and the two trailing buckets; add each measure's maximum.

    The input is an aggregated series of bounded length, so one window over it is cheap.
    """
    w_all = Window.partitionBy(F.lit(1))
    rank = F.dense_rank().over(Window.orderBy(F.col("bucket").desc()))
    out = long.withColumn("_r", rank)
    out = out.withColumn("_latest", F.max("bucket").over(w_all))
    return out.select(
        "bucket", "variable", "value",
        (F.col("bucket") < F.col("_latest")).alias("complete"),
        (F.col("_r") <= 2).alias("trailing"),
        F.max("value").over(Window.partitionBy("variable")).alias("max_value"),
    )


def _popular(lines: DataFrame, keys: list[str], as_of, period) -> DataFrame:
    s = lines.where(in_period(F.col("ts"), as_of, period))
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("double").alias("quantity"),
    )


def popular_items(lines: DataFrame, as_of, period="PT1M", k: int = 5) -> DataFrame:
    """Top products of the period by number of lines, with distinct orders and quantity."""
    agg = _popular(lines, ["product_name", "product_image"], as_of, period)
    order = [F.col("_lines").desc(), F.col("product_name").asc(), F.col("product_image").asc()]
    top = top_k(agg, order, k)
    return top.select(
        F.col("rank").cast("int"), F.col("product_name").alias("product"), F.col("product_image").alias("image"),
        "orders", "quantity", (F.col("quantity") / F.col("orders")).alias("quantity_per_order"),
    )


def popular_categories(lines: DataFrame, as_of, period="PT1M", k: int = 5) -> DataFrame:
    """Top categories of the period by number of lines, with distinct orders and quantity."""
    agg = _popular(lines, ["product_category"], as_of, period)
    top = top_k(agg, [F.col("_lines").desc(), F.col("product_category").asc()], k)
    return top.select(F.col("rank").cast("int"), F.col("product_category").alias("category"), "orders", "quantity")


def _newest(orders: DataFrame, as_of, k: int) -> DataFrame:
    from ovenline.functions.time import ts_lit

    s = orders.where(F.col("ts") <= ts_lit(as_of))
    return top_k(s, [F.col("ts").desc(), F.col("id").desc()], k)


def latest_orders(orders: DataFrame, as_of, k: int = 10) -> DataFrame:
    top = _newest(orders, as_of, k)
    return top.select(
        F.col("rank").cast("int"), "id", F.date_format("ts", "HH:mm:ss:SSS").alias("date_time"),
        F.col("price").cast("double").alias("price"), "user_id",
        F.col("products_ordered").cast("long").alias("products_ordered"),
        F.col("total_quantity").cast("long").alias("total_quantity"),
    )


def recent_users(orders: DataFrame, as_of, k: int = 50) -> DataFrame:
    return _newest(orders, as_of, k).select(F.col("rank").cast("int"), "user_id", "ts")


def recent_order_ids(orders: DataFrame, as_of, k: int = 50) -> DataFrame:
    return _newest(orders, as_of, k).select(F.col("rank").cast("int"), "id", "ts")


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean line count per shop-local date and hour."""
    local = shop_local(F.col("ts"))
    return orders.groupBy(F.to_date(local).alias("local_date"), F.hour(local).cast("int").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("orders"), revenue().alias("revenue"), F.avg("products_ordered").alias("avg_items")
    )


def category_revenue_daily(lines: DataFrame) -> DataFrame:
    """Lines, quantity, distinct orders and revenue per product category and shop-local day."""
    local_date = F.to_date(shop_local(F.col("ts")))
    amount = F.col("quantity").cast("decimal(18,0)") * F.col("line_price")
    return lines.groupBy(local_date.alias("local_date"), F.col("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
        F.count_distinct("order_id").alias("orders"), F.sum(amount).cast("double").alias("revenue"),
    )


def user_order_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer: orders, spend, average order value, first and last order time."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), revenue().alias("revenue"),
        F.count("price").alias("_priced"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).withColumn("avg_order_value", F.when(F.col("_priced") > 0, F.col("revenue") / F.col("_priced")))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known_user"))
    out = per_user.join(known, "user_id", "left")
    return out.select(
        "user_id", "orders", "revenue", "avg_order_value", "first_ts", "last_ts",
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
    )


def email_key() -> Column:
    """The email without its case and surrounding white space."""
    return F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))


def duplicate_users(users: DataFrame) -> DataFrame:
    """Customers registered more than once, by email ignoring case and surrounding white space."""
    u = users.where(F.col("email").isNotNull()).select(email_key().alias("email_key"), "id")
    g = u.groupBy("email_key").agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.col("users") >= 2).select("email_key", "ids", "users")


def arrival_lag_stats(orders_with_arrival: DataFrame) -> DataFrame:
    """How late orders arrive after their creation time, per UTC hour."""
    from ovenline.functions.stats import rank_percentiles
    from ovenline.functions.time import seconds_between

    d = orders_with_arrival.select(
        F.date_trunc("hour", "ts").alias("hour"), seconds_between(F.col("msg_time"), F.col("ts")).alias("lag")
    )
    basic = d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("orders"), F.max("lag").alias("max_lag"), F.min("lag").alias("min_lag"),
        F.count_if(F.col("lag") > 60).alias("late_60s"), F.count_if(F.col("lag") > 21600).alias("late_6h"),
    )
    pct = rank_percentiles(d, ["hour"], "lag", {"p50_lag": 50, "p99_lag": 99})
    return basic.join(pct, "hour").select("hour", "orders", "p50_lag", "p99_lag", "max_lag", "min_lag", "late_60s", "late_6h")


def apply_retention(orders: DataFrame, as_of, keep="P1D") -> DataFrame:
    """Rows with ``as_of - keep < ts <= as_of``; the ``dt`` filter prunes partitions first."""
    hi = to_utc_datetime(as_of)
    lo = hi - to_timedelta(keep)
    pruned = orders.where((F.col("dt") >= F.lit(lo.date())) & (F.col("dt") <= F.lit(hi.date())))
    return pruned.where(in_period(F.col("ts"), as_of, keep))
