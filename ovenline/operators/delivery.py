"""Delivery geography: arrival estimates, route densification and the delivery area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.geo import DELIVERY_AREA, SHOP_LAT, SHOP_LON, great_circle_legs, point_on_leg, strictly_inside, vincenty_m
from ovenline.session import stored


def departures(history: DataFrame) -> DataFrame:
    """Earliest OUT_FOR_DELIVERY time per order."""
    return history.where(F.col("status") == "OUT_FOR_DELIVERY").groupBy("id").agg(F.min("ts").alias("departure"))


def delivery_eta(orders: DataFrame, users: DataFrame, history: DataFrame,
                 origin=(SHOP_LAT, SHOP_LON), km_per_hour: float = 150.0) -> DataFrame:
    """Geodesic distance from the shop to each customer's home, travel time and arrival."""
    u = users.select(F.col("id").alias("_uid"), F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"))
    o = orders.select("id", "user_id").join(u, F.col("user_id") == F.col("_uid"), "left")
    o = o.join(departures(history), "id", "left")
    dist = vincenty_m(F.lit(origin[0]), F.lit(origin[1]), F.col("dest_lat"), F.col("dest_lon"))
    o = o.withColumn("distance_m", dist).withColumn("travel_s", F.col("distance_m") / F.lit(km_per_hour / 3.6))
    arrival = F.timestamp_micros(F.unix_micros("departure") + F.round(F.col("travel_s") * 1_000_000).cast("long"))
    return o.select("id", "user_id", "distance_m", "travel_s", "departure", arrival.alias("arrival"),
                    "dest_lat", "dest_lon")


def route_points(eta: DataFrame, origin=(SHOP_LAT, SHOP_LON), step_s: float = 1.0) -> DataFrame:
    """Per-step courier positions along the great circle from the shop to the customer.

    Seq 0 is the shop at departure, 1..n are IN_TRANSIT at fractions
    i / (n + 1), and n + 1 is DELIVERED at the destination, n being the whole
    steps of travel.

    Every trip expands to hundreds or thousands of rows, so the (small) trip
    table is first spread over a fixed number of partitions, which adaptive
    execution does not merge back, and the expansion runs in parallel instead
    of in the few tasks the trip table would otherwise get. Trips to the same
    place pass the same points; they follow one another, so that stored
    points compress well, and a place with many trips still gets several tasks.
    """
    trips = eta.where(F.col("departure").isNotNull() & F.col("distance_m").isNotNull())
    n = F.floor(F.col("travel_s") / F.lit(step_s)).cast("int")
    parts = int(eta.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    legs = great_circle_legs(F.lit(origin[0]), F.lit(origin[1]), F.col("dest_lat"), F.col("dest_lon"))
    trips = trips.select(
        "id", F.unix_micros("departure").alias("_dep_us"), "dest_lat", "dest_lon", n.alias("n"),
        *[c.alias(k) for k, c in legs.items()],
    )
    place = ["dest_lat", "dest_lon", "id"]
    trips = stored(trips).repartitionByRange(parts, *place).sortWithinPartitions(*place)
    pts = trips.select("*", F.explode(F.sequence(F.lit(0), F.col("n") + 1)).alias("seq"))
    frac = F.col("seq") / (F.col("n") + 1)
    lat, lon = point_on_leg(frac, F.lit(origin[0]), F.lit(origin[1]))
    last = F.col("seq") == F.col("n") + 1
    ts = F.timestamp_micros(F.col("_dep_us") + F.col("seq").cast("long") * F.lit(int(step_s * 1_000_000)))
    return pts.select(
        "id", F.col("seq").cast("int"), ts.alias("ts"),
        F.when(F.col("seq") == 0, F.lit(origin[0])).when(last, F.col("dest_lat")).otherwise(lat).alias("lat"),
        F.when(F.col("seq") == 0, F.lit(origin[1])).when(last, F.col("dest_lon")).otherwise(lon).alias("lon"),
        F.when(F.col("seq") == 0, F.lit(None).cast("string")).when(last, F.lit("DELIVERED")).otherwise(F.lit("IN_TRANSIT")).alias("status"),
    )


def within_delivery_area(users: DataFrame, polygon=DELIVERY_AREA) -> DataFrame:
    """Customers whose home lies strictly inside the delivery polygon."""
    return users.where(strictly_inside(F.col("lat"), F.col("lon"), polygon)).select("id", "lat", "lon")


def orders_outside_area(orders: DataFrame, polygon=DELIVERY_AREA) -> DataFrame:
    """Orders whose delivery point is missing or not strictly inside the delivery area."""
    missing = F.col("delivery_lat").isNull() | F.col("delivery_lon").isNull()
    inside = strictly_inside(F.col("delivery_lat"), F.col("delivery_lon"), polygon)
    reason = F.when(missing, "missing").when(~inside, "outside")
    return orders.select("id", "user_id", "delivery_lat", "delivery_lon", reason.alias("reason")).where(F.col("reason").isNotNull())


def courier_on_time_rate(eta: DataFrame, history: DataFrame, tolerance_s: float = 60.0) -> DataFrame:
    """Per shop-local date and hour of departure, deliveries and the share that arrived on time.

    A delivery is an order with a departure (earliest OUT_FOR_DELIVERY) and a
    DELIVERED version at or after it; its actual trip is the earliest such
    DELIVERED time minus the departure. It is on time when the trip took at
    most the estimated travel time plus ``tolerance_s``. Orders without an
    estimate (unknown destination) count as deliveries but not as on time.
    """
    from ovenline.functions.time import seconds_between, shop_local

    trips = eta.where(F.col("departure").isNotNull()).select("id", "departure", "travel_s")
    delivered = history.where(F.col("status") == "DELIVERED").select("id", F.col("ts").alias("_dts"))
    done = trips.join(delivered, "id").where(F.col("_dts") >= F.col("departure")).groupBy("id", "departure", "travel_s").agg(
        F.min("_dts").alias("delivered_at")
    )
    actual = seconds_between(F.col("delivered_at"), F.col("departure"))
    on_time = F.coalesce(actual <= F.col("travel_s") + F.lit(tolerance_s), F.lit(False))
    local = shop_local(F.col("departure"))
    d = done.select(
        F.to_date(local).alias("local_date"), F.hour(local).cast("int").alias("local_hour"),
        actual.alias("actual_s"), F.col("travel_s"), on_time.alias("on_time"),
    )
    return d.groupBy("local_date", "local_hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("on_time").alias("on_time"),
        (F.count_if("on_time") / F.count(F.lit(1))).alias("on_time_share"),
        F.avg("actual_s").alias("avg_actual_s"),
        F.avg("travel_s").alias("avg_estimated_s"),
    )
