"""The promised delivery time: its error, and that later orders do not change it."""

from __future__ import annotations

import uuid

import pytest
from pyspark.ml import PipelineModel

from ovenline.plans import jobs
from ovenline.sources.tables import table_path

SPLIT = "2026-05-05T00:00:00Z"


def test_error_is_well_below_that_of_the_usual_time(spark, sf001, scratch):
    root = f"{scratch}/promise-{uuid.uuid4().hex[:8]}"
    found = jobs.delivery_time_prediction(spark, sf001, SPLIT, root)
    orders = jobs.order_ingest(spark, sf001).where(f"ts >= timestamp'{SPLIT}'")
    assert found.count() == orders.count()
    assert found.where("predicted_seconds IS NULL OR isnan(predicted_seconds) OR predicted_seconds < 0").isEmpty()
    error = spark.read.parquet(f"{root}/error").first()
    assert error["orders"] > 0 and error["mean_error"] < 0.5 * error["usual_error"]


def test_later_orders_do_not_change_the_model(spark, sf001, scratch):
    root = f"{scratch}/promise-{uuid.uuid4().hex[:8]}"
    feed = spark.read.parquet(table_path(sf001, "order_feed"))
    early = feed.where("payload IS NULL OR coalesce(get_json_object(payload, '$.createdAt'), '') < '2026-05-05'")
    early.write.parquet(table_path(root, "order_feed"))
    spark.read.parquet(table_path(sf001, "status_feed")).write.parquet(table_path(root, "status_feed"))
    models = []
    for data_dir, name in ((sf001, "all"), (root, "early")):
        jobs.delivery_time_prediction(spark, data_dir, SPLIT, f"{root}/{name}")
        models.append(PipelineModel.load(f"{root}/{name}/model").stages[-1])
    assert models[0].coefficients.toArray() == pytest.approx(models[1].coefficients.toArray(), rel=1e-3, abs=1e-2)
    assert models[0].intercept == pytest.approx(models[1].intercept, rel=1e-3)


def test_orders_without_a_delivery_point_get_a_promise(spark, odd_dir):
    found = jobs.delivery_time_prediction(spark, odd_dir)
    assert found.where("predicted_seconds IS NULL OR isnan(predicted_seconds)").isEmpty()
    assert jobs.delivery_time_prediction(spark, odd_dir, "2000-01-01T00:00:00Z").where("predicted_seconds <> 0").isEmpty()
