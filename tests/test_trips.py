"""Courier trips of many orders."""

from datetime import datetime

from ovenline.operators.delivery import route_points


def test_trips_to_one_place_follow_one_another(spark):
    places = [(12.99, 77.60), (12.95, 77.58), (12.97, 77.61)]
    rows = [(f"o{i}", datetime(2026, 5, 4, 12), 2000.0, 48.0, *places[i % 3]) for i in range(60)]
    eta = spark.createDataFrame(rows, "id string, departure timestamp, distance_m double, travel_s double, dest_lat double, dest_lon double")
    points = route_points(eta).collect()
    assert len(points) == 60 * 50 and len({(row.id, row.seq) for row in points}) == len(points)
    ends = [(row.lat, row.lon) for row in points if row.status == "DELIVERED"]
    assert sum(a != b for a, b in zip(ends, ends[1:])) == 2
