"""The sales ledger, the effect of price changes and the demand of the next day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.time import shop_local, to_timedelta, ts_lit


def bookings(orders: DataFrame) -> DataFrame:
    """Orders and revenue per business day and day of booking, both in shop time.

    An order is booked on the day it arrives, or on its own day if the producer's clock runs ahead.
    ``orders`` needs the arrival time ``msg_time``.
    """
    day, arrival = F.to_date(shop_local(F.col("ts"))), F.to_date(shop_local(F.col("msg_time")))
    booked = orders.groupBy(day.alias("business_date"), F.greatest(day, arrival).alias("booked_on")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )
    return booked.withColumn("is_correction", F.col("booked_on") > F.col("business_date"))


def price_changes(versions: DataFrame) -> DataFrame:
    """Moments at which one version of a product follows another directly at a different price."""
    lasting = versions.where("valid_to IS NULL OR valid_to > valid_from")
    order = Window.partitionBy("product_id").orderBy("valid_from")
    before = lasting.select(
        "product_id", F.col("valid_from").alias("changed_at"), F.lag("price").over(order).alias("old_price"),
        F.col("price").alias("new_price"), F.lag("valid_to").over(order).alias("ended"),
    )
    return before.where("ended = changed_at AND old_price <> new_price").drop("ended")


def _hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", ts)


def price_change_effect(changes: DataFrame, lines: DataFrame, period="PT6H") -> DataFrame:
    """Each product's share of all items sold in the ``period`` before and after a change of its price.

    Order lines are read once: their quantities are added up between neighbouring
    points of time at which any span begins or ends, cut at full hours, so a span consists of whole sums.
    """
    length = F.lit(to_timedelta(period))
    first, last = F.col("changed_at") - length, F.col("changed_at") + length
    bounds = changes.select(F.explode(F.array(first, "changed_at", last)).alias("bound"))
    bounds = bounds.groupBy(_hour("bound").alias("hour")).agg(F.collect_set("bound").alias("bounds"))
    passed = F.array_max(F.filter("bounds", lambda bound: bound <= F.col("ts")))
    sold = lines.select("product_id", "quantity", "ts", _hour("ts").alias("hour")).join(bounds, "hour", "left")
    sums = sold.groupBy("product_id", "hour", F.greatest("hour", passed).alias("start")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")
    )
    totals = sums.groupBy("hour", "start").agg(F.sum("quantity").alias("quantity"))
    hours = changes.select(
        "product_id", "changed_at", F.explode(F.sequence(_hour(first), last, F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )

    def around(amounts: DataFrame, keys: list[str], name: str) -> DataFrame:
        inside = hours.join(amounts, keys).where((F.col("start") >= first) & (F.col("start") < last))
        side = lambda earlier: F.coalesce(F.sum(F.when(earlier, F.col("quantity"))), F.lit(0))
        return inside.groupBy("product_id", "changed_at").agg(
            side(F.col("start") < F.col("changed_at")).alias(f"{name}_before"),
            side(F.col("start") >= F.col("changed_at")).alias(f"{name}_after"),
        )

    key = ["product_id", "changed_at"]
    found = changes.join(around(sums, ["product_id", "hour"], "quantity"), key, "left")
    found = found.join(around(totals, ["hour"], "all"), key, "left").fillna(0, ["quantity_before", "quantity_after"])
    share = lambda side: F.try_divide(F.col(f"quantity_{side}"), F.col(f"all_{side}")).alias(f"share_{side}")
    return found.select(
        *key, "old_price", "new_price", "quantity_before", "quantity_after", share("before"), share("after")
    )


def hourly_demand(lines: DataFrame) -> DataFrame:
    """Items ordered per category and hour; lines without a category stay out."""
    known = lines.where("product_category IS NOT NULL")
    return known.groupBy(F.col("product_category").alias("category"), _hour("ts").alias("hour")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("quantity")
    )


def train_demand(demand: DataFrame, split) -> DataFrame:
    """Expected items per category and UTC hour of the day, learned from the hours before ``split``.

    A category's daily demand is spread over the day as that of the whole menu is: this is the most
    likely rate if hour and category act independently, and it is steadier than the few orders that one category has in
    one hour. Days without any order do not count.
    """
    past = demand.where(F.col("hour") < ts_lit(split))
    whole = past.agg(F.sum("quantity").alias("all"), F.countDistinct(F.to_date("hour")).alias("days")).first()
    categories = past.groupBy("category").agg(F.sum("quantity").alias("of_category"))
    hours = past.groupBy(F.hour("hour").alias("hour_of_day")).agg(F.sum("quantity").alias("in_hour"))
    day = categories.select("category", "of_category", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    rate = F.try_divide(F.col("of_category") * F.coalesce("in_hour", F.lit(0)), F.lit(float((whole["all"] or 0) * whole["days"])))
    return day.join(hours, "hour_of_day", "left").select(
        "category", "hour_of_day", F.greatest(F.coalesce(rate, F.lit(0.0)), F.lit(0.0)).alias("predicted_quantity")
    )


def forecast_demand(model: DataFrame, demand: DataFrame, split, hours: int = 24) -> DataFrame:
    """The model's forecast for the ``hours`` from ``split`` on, beside what was ordered in them."""
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda n: F.timestamp_seconds(F.unix_seconds(ts_lit(split)) + n * 3600)))
    coming = model.select("category").distinct().select("category", ahead.alias("hour"))
    found = coming.withColumn("hour_of_day", F.hour("hour")).join(model, ["category", "hour_of_day"])
    return found.join(demand, ["category", "hour"], "left").select(
        "hour", "category", "predicted_quantity", F.coalesce("quantity", F.lit(0)).alias("actual_quantity")
    )


def forecast_error(forecast: DataFrame, demand: DataFrame, split) -> DataFrame:
    """Mean absolute error of a forecast, and of taking each category's mean of the 24 hours before."""
    recent = demand.where((F.col("hour") < ts_lit(split)) & (F.col("hour") >= ts_lit(split) - F.expr("INTERVAL 24 HOURS")))
    means = recent.groupBy("category").agg((F.sum("quantity") / 24).alias("usual"))
    compared = forecast.join(means, "category", "left")
    error = lambda guess: F.avg(F.abs(F.coalesce(guess, F.lit(0.0)) - F.col("actual_quantity")))
    return compared.agg(error("predicted_quantity").alias("mean_error"), error("usual").alias("usual_error"))
