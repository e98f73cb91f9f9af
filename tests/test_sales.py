"""Ledger, forecast, kitchen sites, menu findings and moved orders."""

from __future__ import annotations

import uuid
from datetime import date

import numpy as np
import pytest

from frames import assert_same_rows
from ovenline.functions.geo import SHOP_LAT, SHOP_LON, polygon_contains
from ovenline.operators.sales import bookings
from ovenline.operators.sites import distance_m
from ovenline.plans import jobs, serving


def new_root(scratch: str) -> str:
    return f"{scratch}/sales-{uuid.uuid4().hex[:8]}"


def test_days_are_booked_once(spark, sf001, scratch):
    whole = serving.sales_ledger(spark, sf001, new_root(scratch)).toPandas()
    root, first = new_root(scratch), str(whole["booked_on"].min())
    early = serving.sales_ledger(spark, sf001, root, through=first).toPandas()
    assert set(early["booked_on"]) == {date.fromisoformat(first)}
    for _ in range(2):
        assert_same_rows(serving.sales_ledger(spark, sf001, root).toPandas(), whole)
    assert whole["orders"].sum() == jobs.order_count(spark, sf001).first()[0]


def test_late_orders_are_corrections(spark):
    orders = spark.sql("""SELECT timestamp(ts) AS ts, timestamp(msg_time) AS msg_time, CAST(price AS decimal(18,2)) AS price FROM VALUES
        ('2026-05-04 18:29:59', '2026-05-04 18:29:59', 1.5), ('2026-05-04 18:29:59', '2026-05-04 18:30:00', 2),
        ('2026-05-04 18:30:00', '2026-05-04 18:29:00', 4), ('2026-05-04 01:00:00', '2026-05-04 02:00:00', NULL) AS t(ts, msg_time, price)""")
    first, second = date(2026, 5, 4), date(2026, 5, 5)
    found = {(r["business_date"], r["booked_on"]): (r["orders"], float(r["revenue"]), r["is_correction"]) for r in bookings(orders).collect()}
    assert found == {(first, first): (2, 1.5, False), (first, second): (1, 2.0, True), (second, second): (1, 4.0, False)}


def test_repairs_and_moves_happen_once(spark, odd_dir, scratch):
    root = new_root(scratch)
    assert not serving.repair_enriched_items(spark, odd_dir, root=root).isEmpty()
    assert serving.repair_enriched_items(spark, odd_dir, root=root).isEmpty()
    right = jobs.order_items_enrich(spark, odd_dir).where("ts <= '2026-05-05 14:30:00'").drop("line_price")
    assert_same_rows(serving.serving_store(spark, root).read("live_order_lines").toPandas(), right.toPandas())
    moved = serving.migrate_legacy_orders(spark, odd_dir, root).count()
    assert moved and serving.migrate_legacy_orders(spark, odd_dir, root).isEmpty()
    assert serving.serving_store(spark, root).read("orders").count() == moved + jobs.order_ingest(spark, odd_dir).count()


def test_forecast_halves_the_error_and_sees_no_later_order(spark, sf001, scratch):
    root = new_root(scratch)
    forecast = jobs.demand_forecast(spark, sf001, root=root).toPandas()
    error = spark.read.parquet(f"{root}/error").first()
    assert error["mean_error"] <= error["usual_error"] / 2
    assert len(forecast) == 24 * forecast["category"].nunique() and (forecast["predicted_quantity"] >= 0).all()
    split = "2026-05-05T00:00:00Z"
    demand = jobs.sales.hourly_demand(jobs.order_items_enrich(spark, sf001).where("ts < '2026-05-05'"))
    earlier = jobs.sales.forecast_demand(jobs.sales.train_demand(demand, split), demand, split)
    columns = ["hour", "category", "predicted_quantity"]
    assert_same_rows(earlier.select(*columns).toPandas(), forecast[columns])
    assert jobs.sales.forecast_demand(jobs.sales.train_demand(demand.limit(0), split), demand, split).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_kitchen_sites_equal_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {(float(r[0]), float(r[1])): (r[2], r[3]) for r in jobs.next_kitchen_site(spark, data_dir).collect()}
    rows = jobs.order_ingest(spark, data_dir).dropna(subset=["delivery_lat", "delivery_lon"]).collect()
    points = np.array([(r["delivery_lat"], r["delivery_lon"]) for r in rows if polygon_contains(r["delivery_lat"], r["delivery_lon"])])
    cells = {(np.floor(lat * 100) / 100, np.floor(lon * 100) / 100) for lat, lon in points}
    assert {(round(a, 2), round(b, 2)) for a, b in cells} == found.keys()
    for (lat, lon), (nearer, saved) in found.items():
        gain = distance_m(*points.T, SHOP_LAT, SHOP_LON) - distance_m(*points.T, lat + 0.005, lon + 0.005)
        assert nearer == (gain > 1e-6).sum() and saved == pytest.approx(gain[gain > 0].sum() * 3.6 / 150, abs=1e-6)


def test_menu_findings_of_the_stored_pages(spark, sf0001, odd_dir):
    for data_dir in (sf0001, odd_dir):
        found = jobs.menu_discrepancies(spark, data_dir).toPandas()
        assert found["image"].is_unique and set(found["issue"]) <= {"withdrawn", "no_page", "differs"}
