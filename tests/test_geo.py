"""Geography: ellipsoid distances, route densification and the delivery area, on hand-built rows."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenline.functions.geo import (
    DELIVERY_AREA, SHOP_LAT, SHOP_LON, haversine_m, polygon_contains, strictly_inside, vincenty_m,
)
from ovenline.operators.delivery import route_points

CHECK_LAT, CHECK_LON = 13.010025895408063, 77.62104744796308


def test_vincenty_check_trip_and_edge_cases(spark):
    rows = [(1, CHECK_LAT, CHECK_LON), (2, SHOP_LAT, SHOP_LON), (3, None, None), (4, -SHOP_LAT, SHOP_LON - 180.0)]
    df = spark.createDataFrame(rows, "k int, lat double, lon double")
    got = {r["k"]: r["d"] for r in df.select("k", vincenty_m(F.lit(SHOP_LAT), F.lit(SHOP_LON), F.col("lat"), F.col("lon")).alias("d")).collect()}
    assert got[1] == pytest.approx(4571.372, abs=1e-3)
    assert got[1] / (150 / 3.6) == pytest.approx(109.713, abs=1e-3)
    assert got[2] == 0.0
    assert got[3] is None
    assert got[4] is None or got[4] > 19_000_000


def _slerp(lat1, lon1, lat2, lon2, f):
    p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
    v1 = np.array([math.cos(p1) * math.cos(l1), math.cos(p1) * math.sin(l1), math.sin(p1)])
    v2 = np.array([math.cos(p2) * math.cos(l2), math.cos(p2) * math.sin(l2), math.sin(p2)])
    d = math.acos(max(-1.0, min(1.0, float(v1 @ v2))))
    v = (math.sin((1 - f) * d) * v1 + math.sin(f * d) * v2) / math.sin(d)
    return math.degrees(math.atan2(v[2], math.hypot(v[0], v[1]))), math.degrees(math.atan2(v[1], v[0]))


def test_route_points_match_brute_force(spark):
    travel = 4571.372 / (150 / 3.6)
    dep = datetime(2026, 5, 5, 12, 0, 0)
    trips = spark.createDataFrame(
        [("a", dep, 4571.372, travel, CHECK_LAT, CHECK_LON), ("same", dep, 0.0, 0.0, SHOP_LAT, SHOP_LON)],
        "id string, departure timestamp, distance_m double, travel_s double, dest_lat double, dest_lon double",
    )
    rows = route_points(trips).orderBy("id", "seq").collect()
    a = [r for r in rows if r["id"] == "a"]
    assert len(a) == 111
    assert sum(r["status"] == "IN_TRANSIT" for r in a) == 109
    assert (a[0]["lat"], a[0]["lon"], a[0]["status"], a[0]["ts"]) == (SHOP_LAT, SHOP_LON, None, dep)
    assert (a[-1]["lat"], a[-1]["lon"], a[-1]["status"]) == (CHECK_LAT, CHECK_LON, "DELIVERED")
    assert (a[-1]["ts"] - dep).total_seconds() == 110
    for r in a[1:-1]:
        lat, lon = _slerp(SHOP_LAT, SHOP_LON, CHECK_LAT, CHECK_LON, r["seq"] / 110)
        assert r["lat"] == pytest.approx(lat, abs=1e-9) and r["lon"] == pytest.approx(lon, abs=1e-9)
    same = [r for r in rows if r["id"] == "same"]
    assert [r["seq"] for r in same] == [0, 1] and same[1]["status"] == "DELIVERED"


def test_haversine_matches_python(spark):
    pts = [(12.9, 77.5, 13.1, 77.7), (0.0, 0.0, 0.0, 1.0), (12.97, 77.59, 12.97, 77.59)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (a, b, c, d), g in zip(pts, got):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        assert g == pytest.approx(2 * 6371008.8 * math.asin(math.sqrt(h)), abs=1e-6)


def test_strictly_inside_matches_brute_force(spark):
    rng = random.Random(7)
    lats = [v[0] for v in DELIVERY_AREA]
    lons = [v[1] for v in DELIVERY_AREA]
    pts = [(rng.uniform(min(lats) - 0.05, max(lats) + 0.05), rng.uniform(min(lons) - 0.05, max(lons) + 0.05))
           for _ in range(400)]
    pts += [DELIVERY_AREA[2], (SHOP_LAT, SHOP_LON), (SHOP_LON, SHOP_LAT)]
    (y1, x1), (y2, x2) = DELIVERY_AREA[2], DELIVERY_AREA[3]
    pts.append(((y1 + y2) / 2, (x1 + x2) / 2))
    df = spark.createDataFrame(pts + [(None, 77.6)], "lat double, lon double")
    got = df.select("lat", "lon", strictly_inside(F.col("lat"), F.col("lon")).alias("inside")).collect()
    for r in got:
        want = r["lat"] is not None and polygon_contains(r["lat"], r["lon"])
        assert r["inside"] == want, (r["lat"], r["lon"])
    assert not polygon_contains(*DELIVERY_AREA[2])
    assert polygon_contains(SHOP_LAT, SHOP_LON) and not polygon_contains(SHOP_LON, SHOP_LAT)
