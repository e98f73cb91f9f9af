"""The delivery time promised at placement, learned from earlier deliveries."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.functions.geo import SHOP_LAT, SHOP_LON, haversine_m
from ovenline.functions.time import seconds_between, shop_local

FARTHEST_KM = 100.0
FEATURES = ["km", "line_count", "quantity", "hour_sin", "hour_cos"]


def km_from_shop(lat: Column, lon: Column) -> Column:
    """Great-circle distance to the shop; null for a missing point or one too far off to be real."""
    km = haversine_m(F.lit(SHOP_LAT), F.lit(SHOP_LON), lat, lon) / 1000
    return F.when(km <= FARTHEST_KM, km)


def with_features(orders: DataFrame) -> DataFrame:
    """What an order carries when it is placed, as numbers."""
    angle = F.hour(shop_local(F.col("ts"))) * (F.pi() / 12)
    return orders.withColumns({
        "km": km_from_shop(F.col("delivery_lat"), F.col("delivery_lon")),
        "line_count": F.col("products_ordered").cast("double"),
        "quantity": F.coalesce(F.col("total_quantity"), F.lit(0)).cast("double"),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    })


def with_duration(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders with the seconds to their first DELIVERED status, null without one."""
    delivered = history.where("status = 'DELIVERED'").groupBy("id").agg(F.min("ts").alias("delivered"))
    return orders.join(delivered, "id", "left").withColumn("actual_seconds", seconds_between(F.col("delivered"), F.col("ts")))


def train_promise(delivered: DataFrame) -> PipelineModel:
    """A regression on orders with ``actual_seconds`` that a few very late deliveries do not sway.

    Orders without a usable delivery point are taken to be at the median distance.
    """
    stages = [
        Imputer(inputCols=["km"], outputCols=["km"], strategy="median"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="actual_seconds", loss="huber", epsilon=1.35, regParam=1e-6, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(with_features(delivered))


def promise(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Orders with ``predicted_seconds``, never negative."""
    scored = model.transform(with_features(orders))
    return scored.select(*orders.columns, F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_seconds"))


def promise_error(predicted: DataFrame, usual_seconds: float) -> DataFrame:
    """Mean absolute error of the predictions, and of always promising ``usual_seconds``."""
    known = predicted.where("actual_seconds IS NOT NULL")
    return known.agg(
        F.count("*").alias("orders"),
        F.avg(F.abs(F.col("predicted_seconds") - F.col("actual_seconds"))).alias("mean_error"),
        F.avg(F.abs(F.lit(usual_seconds) - F.col("actual_seconds"))).alias("usual_error"),
    )
