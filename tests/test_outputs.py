"""Jobs without a SQL statement, checked by their laws and by brute force on the tables."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ovenline.plans import jobs
from ovenline.plans.inputs import DEFAULT_AS_OF


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_percentiles_within_rank_bound(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    approx = {r["status"]: r for r in jobs.approx_dwell_percentiles(spark, sf001).collect()}
    exact = {r["status"]: r for r in jobs.status_dwell_stats(spark, sf001).collect()}
    state = jobs.current_order_state(spark, sf001).toPandas()
    as_of = pd.Timestamp(DEFAULT_AS_OF).tz_localize(None)
    state["age"] = (as_of - pd.to_datetime(state["ts"])).dt.total_seconds()
    assert set(approx) == set(exact)
    for status, row in approx.items():
        ages = sorted(state.loc[state["status"] == status, "age"])
        n = len(ages)
        for col in ("min", "avg", "max"):
            assert row[col] == pytest.approx(exact[status][col], abs=1e-6)
        for col, p in (("percentile50", 50), ("percentile75", 75), ("percentile90", 90), ("percentile99", 99)):
            target = math.floor(n * p / 100)
            ranks = [i for i, a in enumerate(ages) if abs(a - row[col]) < 1e-6]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1e-9, (status, col)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_late_drops_complete_the_windows(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    windows = jobs.hopping_window_metrics(spark, sf001)
    drops = jobs.late_order_drops(spark, sf001)
    orders = jobs.order_ingest(spark, sf001).count()
    counted = windows.agg(F.sum("orders")).first()[0]
    dropped = drops.agg(F.sum("dropped_windows")).first()[0] or 0
    assert counted + dropped == 60 * orders
    assert drops.where((F.col("dropped_windows") < 1) | (F.col("dropped_windows") > 60)).count() == 0
    behind = drops.where(F.col("stream_time") - F.col("ts") > F.expr("INTERVAL 120 SECONDS"))
    assert behind.where(F.col("dropped_windows") != 60).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_enriched_items_json_round_trip(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    lines = jobs.order_items_enrich(spark, sf001).toPandas()
    records = jobs.enriched_items_json(spark, sf001).toPandas()
    assert len(records) == len(lines)
    got = sorted(
        (k, v["orderId"], v["createdAt"], v["product"]["id"], v["product"]["name"], v["orderItem"]["quantity"])
        for k, v in ((r.key, json.loads(r.value)) for r in records.itertuples())
    )
    want = sorted(
        (r.order_id, r.order_id, pd.Timestamp(r.ts).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3], str(r.product_id),
         r.product_name, None if pd.isna(r.quantity) else int(r.quantity))
        for r in lines.itertuples()
    )
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_enriched_orders_json_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def record(row):
        items = row["items"] and [
            {"productId": i["product_id"], "quantity": i["quantity"], "price": number(i["price"])} for i in row["items"]
        ]
        return {
            "id": row["id"], "userId": str(row["user_id"]), "status": row["status"],
            "createdAt": row["ts"].isoformat(timespec="milliseconds"), "price": number(row["price"]), "items": items,
        }

    def number(value):
        return None if value is None else float(value)

    wanted = [json.dumps(record(row), sort_keys=True) for row in jobs.orders_enriched_upsert(spark, data_dir).collect()]
    got = [json.loads(row["value"]) for row in jobs.enriched_orders_json(spark, data_dir).collect()]
    assert sorted(json.dumps(value, sort_keys=True) for value in got) == sorted(wanted)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_snapshot_to_changelog_round_trip(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    table = jobs.product_table_from_changes(spark, sf001).toPandas()
    records = jobs.snapshot_to_changelog(spark, sf001).toPandas()
    parsed = {r.key: json.loads(r.value) for r in records.itertuples()}
    assert len(parsed) == len(records) == len(table)
    for r in table.itertuples():
        v = parsed[str(r.id)]
        assert set(v) == {"id", "name", "description", "category", "price", "image"}
        assert v["id"] == str(r.id) and v["name"] == r.name and v["price"] == r.price
        assert v["description"] == (None if pd.isna(r.description) else r.description)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_courier_on_time_rate_matches_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    eta = jobs.delivery_eta(spark, sf001).toPandas()
    hist = jobs.orders_enriched_upsert(spark, sf001).toPandas()
    delivered = hist[hist["status"] == "DELIVERED"][["id", "ts"]]
    m = eta.dropna(subset=["departure"]).merge(delivered, on="id")
    m = m[m["ts"] >= m["departure"]].groupby(["id", "departure", "travel_s"], dropna=False, as_index=False)["ts"].min()
    m["actual"] = (m["ts"] - m["departure"]).dt.total_seconds()
    m["on_time"] = (m["actual"] <= m["travel_s"] + 60).fillna(False)
    local = m["departure"] + pd.Timedelta(minutes=330)
    m["local_date"], m["local_hour"] = local.dt.date, local.dt.hour
    want = m.groupby(["local_date", "local_hour"]).agg(deliveries=("id", "size"), on_time=("on_time", "sum"))
    got = jobs.courier_on_time_rate(spark, sf001).toPandas().set_index(["local_date", "local_hour"]).sort_index()
    assert len(got) == len(want) > 0
    for key, row in want.iterrows():
        assert got.loc[key, "deliveries"] == row["deliveries"] and got.loc[key, "on_time"] == row["on_time"]
        assert got.loc[key, "on_time_share"] == pytest.approx(row["on_time"] / row["deliveries"])


def test_catalogue_job_writes_csv_json_and_reports(spark, sf001, scratch):
    out = f"{scratch}/catalogue"
    written = jobs.build_product_catalogue(spark, sf001, out)
    normalized = jobs.normalize_products(spark, sf001)
    assert written.count() == normalized.count() > 0
    csv = spark.read.option("header", True).csv(f"{out}/csv")
    assert csv.columns == ["name", "description", "price", "category", "image"]
    assert csv.count() == written.count()
    assert sorted(r["name"] for r in csv.collect()) == sorted(r["name"] for r in normalized.collect())
    js = spark.read.json(f"{out}/json")
    assert js.count() == written.count() and {"crustSizes", "prices", "crusts"} <= set(js.columns)
    assert spark.read.parquet(f"{out}/pending").count() == jobs.pending_pages(spark, sf001).count()
    errors = spark.read.parquet(f"{out}/errors")
    assert errors.count() == jobs.extract_products(spark, sf001).where("error IS NOT NULL").count()


def test_delivery_eta_rows(spark, sf001):
    from ovenline.functions.geo import SHOP_LAT, SHOP_LON, vincenty_inverse

    eta = jobs.delivery_eta(spark, sf001).toPandas()
    assert len(eta) == jobs.order_ingest(spark, sf001).count()
    users = jobs.attach_user_location(spark, sf001).toPandas().set_index("id")
    sample = eta.dropna(subset=["distance_m"]).head(200)
    lat = users.loc[sample["id"], "user_lat"].to_numpy()
    lon = users.loc[sample["id"], "user_lon"].to_numpy()
    want = vincenty_inverse([SHOP_LAT] * len(sample), [SHOP_LON] * len(sample), lat, lon)
    assert sample["distance_m"].to_numpy() == pytest.approx(want, abs=1e-6)
    assert (eta["travel_s"].dropna() == (eta["distance_m"] / (150 / 3.6)).dropna()).all()
    both = eta.dropna(subset=["departure", "travel_s"])
    lag = (both["arrival"] - both["departure"]).dt.total_seconds() - both["travel_s"]
    assert lag.abs().max() < 1e-5
    assert eta.loc[eta["departure"].isna(), "arrival"].isna().all()
