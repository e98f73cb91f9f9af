"""Hopping windows over orders with per-record lateness, as a stream processor applies it.

An order arriving when the stream time (the greatest order time seen so far,
itself included) is already past a window's end plus the grace period is
dropped for that window only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.time import to_timedelta, to_utc_datetime


def stream_time(orders: DataFrame, arrival: list[str], prior_max=None) -> DataFrame:
    """Add ``stream_time``: the running maximum of ``ts`` in arrival order.

    Arrivals are cut into seconds of ``msg_time`` and those into hours. The
    hour maxima are carried forward over the table of hours, the second
    maxima within each hour, and a window within each second gives the
    running maximum inside it; so a task orders at most one second of
    arrivals and the carried tables have one row per hour or per second.
    ``prior_max`` seeds the maximum from earlier input, in microseconds since
    1970, which mean the same in every time zone.
    """
    t = arrival[0]
    df = orders.withColumn("_sec", F.date_trunc("second", t)).withColumn("_hr", F.date_trunc("hour", t))
    secs = df.groupBy("_hr", "_sec").agg(F.max("ts").alias("_smax"))
    hours = secs.groupBy("_hr").agg(F.max("_smax").alias("_hmax"))
    hours = hours.select("_hr", F.max("_hmax").over(
        Window.orderBy("_hr").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_hr"))
    in_hour = F.max("_smax").over(Window.partitionBy("_hr").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1))
    secs = secs.withColumn("_before_sec", in_hour).join(hours, "_hr")
    secs = secs.select("_sec", F.greatest("_before_hr", "_before_sec").alias("_before"))
    within = F.max("ts").over(Window.partitionBy("_sec").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_within", within).join(secs, "_sec")
    st = F.greatest(F.col("_within"), F.col("_before"))
    if prior_max is not None:
        st = F.greatest(st, F.timestamp_micros(F.lit(prior_max)))
    return df.withColumn("stream_time", st).drop("_sec", "_hr", "_within", "_before")


def window_drops(orders: DataFrame, size="PT1M", hop="PT1S", grace="PT1M") -> DataFrame:
    """Per order: the window starts it counts in, ``[lo, hi]`` in hop units, and the number dropped.

    The order belongs to the windows starting in ``(ts - size, ts]`` on the hop
    grid, and counts in those with ``start + size + grace > stream_time``.
    """
    size_ms = int(to_timedelta(size).total_seconds() * 1000)
    hop_ms = int(to_timedelta(hop).total_seconds() * 1000)
    grace_ms = int(to_timedelta(grace).total_seconds() * 1000)
    per = size_ms // hop_ms
    ts_ms = F.unix_millis("ts")
    last = F.floor(ts_ms / F.lit(hop_ms)).cast("long")
    first = last - F.lit(per - 1)
    limit = F.unix_millis("stream_time") - F.lit(size_ms + grace_ms)
    open_from = F.floor(limit / F.lit(hop_ms)).cast("long") + 1
    lo = F.greatest(first, open_from)
    dropped = F.least(F.greatest(open_from - first, F.lit(0)), F.lit(per)).cast("int")
    return orders.withColumns({"_lo": lo, "_hi": last, "dropped_windows": dropped})


def hopping_window_metrics(orders: DataFrame, size="PT1M", hop="PT1S", grace="PT1M") -> DataFrame:
    """Count and revenue per window for orders that were in time for it.

    Orders are first aggregated per (first counted window, last window), which
    for on-time traffic is one row per second of order time; only those
    aggregates are expanded to their windows.
    """
    hop_ms = int(to_timedelta(hop).total_seconds() * 1000)
    size_ms = int(to_timedelta(size).total_seconds() * 1000)
    w = window_drops(orders, size, hop, grace).where(F.col("_lo") <= F.col("_hi"))
    agg = w.groupBy("_lo", "_hi").agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("price"), F.lit(0))).alias("r"))
    ex = agg.select(F.explode(F.sequence("_lo", "_hi")).alias("_w"), "n", "r")
    out = ex.groupBy("_w").agg(F.sum("n").alias("orders"), F.sum("r").cast("double").alias("revenue"))
    start = F.timestamp_millis(F.col("_w") * F.lit(hop_ms))
    return out.select(start.alias("window_start"), F.timestamp_millis(F.col("_w") * F.lit(hop_ms) + F.lit(size_ms)).alias("window_end"),
                      "orders", "revenue")


def late_order_drops(orders: DataFrame, size="PT1M", hop="PT1S", grace="PT1M") -> DataFrame:
    w = window_drops(orders, size, hop, grace).where(F.col("dropped_windows") > 0)
    return w.select("id", "msg_offset", "ts", "stream_time", "dropped_windows")


def window_overview(windows: DataFrame, as_of, size="PT1M") -> DataFrame:
    """Current and previous window read from stored windows: the smallest start in each range."""
    hi = to_utc_datetime(as_of)
    p = to_timedelta(size)
    cur = F.col("window_start").between(F.lit(hi - p), F.lit(hi))
    prev = F.col("window_start").between(F.lit(hi - 2 * p), F.lit(hi - p))
    pick = lambda cond: F.min_by(F.struct("orders", "revenue"), F.when(cond, F.col("window_start")))
    s = windows.where(cur | prev).agg(pick(cur).alias("c"), pick(prev).alias("p"))
    return s.select(
        F.coalesce(F.col("c.orders"), F.lit(0)).cast("long").alias("current_orders"),
        F.coalesce(F.col("c.revenue"), F.lit(0.0)).alias("current_revenue"),
        F.coalesce(F.col("p.orders"), F.lit(0)).cast("long").alias("previous_orders"),
        F.coalesce(F.col("p.revenue"), F.lit(0.0)).alias("previous_revenue"),
    )
