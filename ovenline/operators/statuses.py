"""Order status history: the two-hour join, current state and lifecycle analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.stats import rank_percentiles
from ovenline.functions.time import age_seconds, seconds_between, shop_local, to_timedelta, ts_lit
from ovenline.operators.tables import global_rank, latest_by_key, rank_within
from ovenline.sources.feeds import LIFECYCLE, decode_statuses, status_versions

JOIN_WINDOW = dt.timedelta(hours=2)

HISTORY_COLUMNS = ["id", "user_id", "status", "items", "price", "ts", "seq", "dt", "is_current"]


def join_order_statuses(orders: DataFrame, versions: DataFrame, within=JOIN_WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status versions whose order exists and lies within ``within`` of the status time, bounds included.

    Both sides are shuffled once on the order id; the window that marks the
    current row reuses that partitioning. Of customer, items and price, the result has those that ``orders`` has.
    ``keep`` names further columns of either side.
    """
    w = to_timedelta(within)
    facts = [name for name in ("user_id", "items", "price", *keep) if name in orders.columns]
    o = orders.select(F.col("id").alias("_oid"), *facts, F.col("ts").alias("_order_ts"))
    cond = (
        (versions["id"] == o["_oid"])
        & (versions["ts"] >= o["_order_ts"] - F.lit(w))
        & (versions["ts"] <= o["_order_ts"] + F.lit(w))
    )
    joined = versions.join(o, cond, "inner")
    columns = [name for name in HISTORY_COLUMNS if name in joined.columns]
    return joined.select(*columns, F.to_date("ts").alias("dt"), *keep)


def mark_current(history: DataFrame) -> DataFrame:
    """Add ``is_current``, true on the latest version of each order."""
    w = Window.partitionBy("id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return history.withColumn("is_current", F.row_number().over(w) == 1)


def orders_enriched_upsert(orders: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Every status version joined to its order, with ``is_current`` on the latest per order."""
    return mark_current(join_order_statuses(orders, status_versions(status_feed))).select(*HISTORY_COLUMNS)


def stored_orders_enriched(orders: DataFrame, status_feed: DataFrame) -> DataFrame:
    """The same rows as :func:`orders_enriched_upsert` from orders that are cheap to read twice.

    Versions are sorted before they get the customer and lines of their order, so
    no task sorts a copy of the order for each of its versions.
    """
    marked = mark_current(join_order_statuses(orders.select("id", "ts"), status_versions(status_feed)))
    return marked.join(orders.select("id", "user_id", "items", "price"), "id").select(*HISTORY_COLUMNS)


def enriched_orders_json(history: DataFrame) -> DataFrame:
    """Status versions with their orders as keyed JSON records (key = order id), nulls written out."""
    items = F.transform("items", lambda i: F.struct(i["product_id"].alias("productId"), i["quantity"], i["price"]))
    value = F.to_json(
        F.struct(
            "id", F.col("user_id").cast("string").alias("userId"), "status",
            F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("createdAt"), "price", items.alias("items"),
        ),
        {"ignoreNullFields": "false"},
    )
    return history.select(F.col("id").alias("key"), value.alias("value"))


def status_quarantine(orders: DataFrame, status_feed: DataFrame, within=JOIN_WINDOW) -> DataFrame:
    """Distinct status records that cannot become a status version, with the first reason."""
    w = to_timedelta(within)
    rec = decode_statuses(status_feed).dropDuplicates(["msg_offset"])
    o = orders.select(F.col("id").alias("_oid"), F.col("ts").alias("_order_ts"))
    joined = rec.join(o, rec["id"] == o["_oid"], "left")
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("_oid").isNull(), "no_order"),
        F.when(F.abs(seconds_between(F.col("ts"), F.col("_order_ts"))) > w.total_seconds(), "outside_window"),
    )
    out = joined.select(
        "msg_offset", "msg_key", F.col("raw_order_id").alias("order_id"), F.col("raw_status").alias("status"),
        "updated_at", reason.alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


def current_order_state(history: DataFrame, as_of) -> DataFrame:
    """One row per order: its latest status version at ``as_of`` (greatest ts, then seq)."""
    h = history.where(F.col("ts") <= ts_lit(as_of)).select("id", "user_id", "status", "price", "ts", "seq")
    return latest_by_key(h, ["id"], ["ts", "seq"]).select("id", "user_id", "status", "price", "ts", "seq")


def orders_by_current_status(state: DataFrame) -> DataFrame:
    return state.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("ts").alias("oldest_ts"),
        F.sum("price").cast("double").alias("revenue"),
    )


DWELL_PERCENTS = {"percentile50": 50, "percentile75": 75, "percentile90": 90, "percentile99": 99}
DWELL_COLUMNS = ["status", "min", "percentile50", "avg", "percentile75", "percentile90", "percentile99", "max"]


def _dwell_input(state: DataFrame, as_of, exclude) -> DataFrame:
    s = state.where(~F.col("status").isin(*exclude)) if exclude else state
    return s.select("status", age_seconds(F.col("ts"), as_of).alias("age"))


def status_dwell_stats(state: DataFrame, as_of, exclude=("DELIVERED", "OUT_FOR_DELIVERY")) -> DataFrame:
    """Per current status: min, mean, max and exact rank percentiles of the time spent in it so far."""
    ages = _dwell_input(state, as_of, exclude)
    basic = ages.groupBy("status").agg(F.min("age").alias("min"), F.avg("age").alias("avg"), F.max("age").alias("max"))
    pct = rank_percentiles(ages, ["status"], "age", DWELL_PERCENTS)
    return basic.join(pct, "status").select(*DWELL_COLUMNS)


def approx_dwell_percentiles(state: DataFrame, as_of, exclude=("DELIVERED", "OUT_FOR_DELIVERY"), accuracy: int = 10000) -> DataFrame:
    """As :func:`status_dwell_stats` with approximate percentiles (rank error at most n / accuracy).

    ``percentile_approx`` returns the value of zero-based rank ``ceil(p * n) - 1``
    while the stated rank is ``floor(p * n)``; asking for ``p`` plus a
    negligible amount makes the two agree whenever the sketch is exact, so
    small groups get the exact element and large ones stay within the
    sketch's rank error.
    """
    ages = _dwell_input(state, as_of, exclude)
    nudge = 1e-9
    pcts = F.percentile_approx("age", [0.5 + nudge, 0.75 + nudge, 0.9 + nudge, 0.99 + nudge], accuracy)
    out = ages.groupBy("status").agg(F.min("age").alias("min"), F.avg("age").alias("avg"), F.max("age").alias("max"), pcts.alias("_p"))
    return out.select(
        "status", "min", F.col("_p")[0].alias("percentile50"), "avg", F.col("_p")[1].alias("percentile75"),
        F.col("_p")[2].alias("percentile90"), F.col("_p")[3].alias("percentile99"), "max",
    )


def stuck_orders(state: DataFrame, as_of, status: str = "BEING_COOKED", threshold_ms: int = 60_000, k: int | None = None) -> DataFrame:
    """Orders in ``status`` for strictly longer than the threshold, oldest first, ranked."""
    age = age_seconds(F.col("ts"), as_of)
    s = state.where((F.col("status") == status) & (age * 1000 > threshold_ms))
    s = s.select("id", F.col("price").cast("double").alias("price"), "ts", age.alias("time_in_status"))
    order = [F.col("ts").asc(), F.col("id").asc()]
    if k is not None:
        top = s.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = global_rank(s, order)
    return ranked.select(F.col("rank").cast("int"), "id", "price", "ts", "time_in_status")


def user_orders(state: DataFrame, user_ids=None, k: int = 50) -> DataFrame:
    """Each user's orders by current status time, newest first, at most ``k``."""
    s = state if user_ids is None else state.where(F.col("user_id").isin(list(user_ids)))
    ranked = rank_within(s, ["user_id"], [F.col("ts").desc(), F.col("id").asc()], k)
    return ranked.select(
        "user_id", F.col("rank").cast("int"), "id", F.col("price").cast("double").alias("price"), "ts",
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts_text"),
    )


def status_history(history: DataFrame, as_of, ids=None, k: int = 50) -> DataFrame:
    """All status versions per order up to ``as_of``, newest first, at most ``k``."""
    h = history.where(F.col("ts") <= ts_lit(as_of))
    if ids is not None:
        h = h.where(F.col("id").isin(list(ids)))
    ranked = rank_within(h, ["id"], [F.col("ts").desc(), F.col("seq").desc()], k)
    return ranked.select(
        "id", F.col("rank").cast("int"), "ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts_text"),
        "status", "user_id",
    )


def status_transition_times(history: DataFrame) -> DataFrame:
    """Time spent in each status an order has left (until its next version)."""
    w = Window.partitionBy("id").orderBy("ts", "seq")
    h = history.select("id", "status", "ts", "seq")
    h = h.withColumn("left_at", F.lead("ts").over(w)).withColumn("next_status", F.lead("status").over(w))
    h = h.where(F.col("left_at").isNotNull())
    return h.select(
        "id", "status", F.col("ts").alias("entered_at"), "left_at", "next_status",
        seconds_between(F.col("left_at"), F.col("ts")).alias("seconds"),
    )


def lifecycle_rank(status_col):
    expr = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(LIFECYCLE, start=1))):
        expr = F.when(status_col == s, F.lit(i)).otherwise(expr)
    return expr


def status_sequence_violations(history: DataFrame) -> DataFrame:
    """Orders whose status history breaks the lifecycle order, one row per issue found."""
    h = history.select("id", "ts", "seq", "status", lifecycle_rank(F.col("status")).alias("r"))
    seqs = h.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("ts", "seq", "status", "r"))).alias("v"))
    ranks = F.transform("v", lambda x: x["r"])
    statuses = F.transform("v", lambda x: x["status"])
    n = F.size("v")
    backwards = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda i: (i < n) & (F.element_at(ranks, i + 1) < F.element_at(ranks, i)))
    repeated = F.size(F.array_distinct(statuses)) < n
    no_placed = ~F.array_contains(statuses, "PLACED_ORDER")
    skipped = F.size(F.array_distinct(ranks)) < F.array_max(ranks)
    issues = F.filter(
        F.array(
            F.when(backwards, F.lit("backwards")), F.when(repeated, F.lit("repeated")),
            F.when(no_placed, F.lit("no_placed")), F.when(skipped, F.lit("skipped")),
        ),
        lambda x: x.isNotNull(),
    )
    out = seqs.select("id", F.array_join(statuses, ">").alias("detail"), F.explode(issues).alias("issue"))
    return out.select("id", "issue", "detail")


def status_occupancy_per_minute(history: DataFrame, start, end) -> DataFrame:
    """Orders per status at every minute boundary ``t`` with ``start < t <= end``.

    Each version holds from its time until the order's next version. It adds
    one at the first boundary at or after its start and removes it at the
    first boundary at or after its end; per status a running sum over the
    minute grid gives the counts. Work grows with the versions plus the grid,
    never with orders times minutes.
    """
    s_ep = int(to_utc_timestamp_seconds(start))
    e_ep = int(to_utc_timestamp_seconds(end))
    w = Window.partitionBy("id").orderBy("ts", "seq")
    h = history.select("id", "status", "ts", "seq").withColumn("_to", F.lead("ts").over(w))

    def first_boundary(ts_col):
        ms = F.unix_millis(ts_col)
        return F.ceil(ms / F.lit(60000.0)).cast("long") * 60

    lo = F.greatest(first_boundary(F.col("ts")), F.lit((s_ep // 60 + 1) * 60))
    hi = F.when(F.col("_to").isNull(), F.lit(e_ep + 60)).otherwise(F.least(first_boundary(F.col("_to")), F.lit(e_ep + 60)))
    h = h.select("status", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") < F.col("hi"))
    deltas = h.select("status", F.col("lo").alias("m"), F.lit(1).alias("d")).unionByName(
        h.select("status", F.col("hi").alias("m"), F.lit(-1).alias("d"))
    ).groupBy("status", "m").agg(F.sum("d").alias("d"))
    spark = history.sparkSession
    first = (s_ep // 60 + 1) * 60
    grid = spark.range(first, e_ep + 1, 60).select(F.col("id").alias("m"), F.explode(F.array(*[F.lit(s) for s in LIFECYCLE])).alias("status"))
    g = grid.join(deltas, ["status", "m"], "left")
    run = Window.partitionBy("status").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("orders", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(run))
    g = g.where(F.col("orders") > 0)
    return g.select(F.timestamp_seconds("m").alias("minute_end"), "status", F.col("orders").cast("long"))


def to_utc_timestamp_seconds(value) -> float:
    from ovenline.functions.time import to_utc_datetime

    return to_utc_datetime(value).timestamp()


DURATION_PERCENTS = {"p50_seconds": 50, "p90_seconds": 90}


def delivery_duration_stats(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Placement-to-delivery time per shop-local date and hour of placement."""
    delivered = history.where(F.col("status") == "DELIVERED").groupBy("id").agg(F.min("ts").alias("delivered"))
    d = orders.select("id", F.col("ts").alias("placed")).join(delivered, "id")
    local = shop_local(F.col("placed"))
    d = d.select(
        F.to_date(local).alias("local_date"), F.hour(local).alias("local_hour"),
        seconds_between(F.col("delivered"), F.col("placed")).alias("duration"),
    )
    keys = ["local_date", "local_hour"]
    basic = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("duration").alias("avg_seconds"), F.max("duration").alias("max_seconds")
    )
    pct = rank_percentiles(d, keys, "duration", DURATION_PERCENTS)
    return basic.join(pct, keys).select(
        "local_date", F.col("local_hour").cast("int"), "orders", "avg_seconds", "p50_seconds", "p90_seconds", "max_seconds"
    )




def order_funnel_conversion(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Per shop-local date and hour of placement, how many orders reached each lifecycle status.

    An order reaches a status when its history holds a version of it. Every
    hour with orders gets all six stages; ``share_of_previous`` divides a
    stage's orders by the stage before it (by the orders placed for the
    first stage) and is null when that count is zero. Each status is counted
    by a distinct count per (hour, status), so no order's history is
    gathered anywhere.
    """
    local = shop_local(F.col("ts"))
    placed = orders.select("id", F.to_date(local).alias("local_date"), F.hour(local).cast("int").alias("local_hour"))
    keys = ["local_date", "local_hour"]
    reached = history.select("id", "status").join(placed, "id").groupBy(*keys, "status").agg(
        F.countDistinct("id").alias("orders_reached")
    )
    groups = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_placed"))
    stages = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(s).alias("status")) for i, s in enumerate(LIFECYCLE, start=1)])
    grid = groups.select(*keys, "_placed", F.inline(stages))
    out = grid.join(reached, [*keys, "status"], "left").withColumn(
        "orders_reached", F.coalesce(F.col("orders_reached"), F.lit(0)).cast("long")
    )
    prev = F.lag("orders_reached").over(Window.partitionBy(*keys).orderBy("stage"))
    base = F.when(F.col("stage") == 1, F.col("_placed")).otherwise(prev)
    share = F.when(base > 0, F.col("orders_reached") / base)
    return out.select(*keys, "status", F.col("stage").cast("int"), "orders_reached", share.alias("share_of_previous"))
