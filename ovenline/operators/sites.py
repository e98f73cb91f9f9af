"""Where a second kitchen would save the most courier time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.geo import DELIVERY_AREA, EARTH_RADIUS_M, SHOP_LAT, SHOP_LON, strictly_inside

CELLS_PER_DEGREE = 100
#: Distances held in memory at once.
BLOCK = 1 << 20


def distance_m(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Great-circle distances on a sphere between arrays of points in degrees."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    half = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def kitchen_sites(orders: DataFrame, origin=(SHOP_LAT, SHOP_LON), km_per_hour: float = 150.0, area=DELIVERY_AREA) -> DataFrame:
    """Every cell of 0.01 degrees with deliveries: orders nearer to its centre than to ``origin``, and the seconds saved.

    Orders outside the area or without a delivery point do not count. The cells are
    bounded by the area, not by the orders, so every task compares its points with all of them and returns one sum for each.
    """
    cell = lambda column: F.floor(F.col(column).cast("decimal(20,12)") * CELLS_PER_DEGREE).cast("int")
    points = (
        orders.where(strictly_inside(F.col("delivery_lat"), F.col("delivery_lon"), area))
        .groupBy(F.col("delivery_lat").alias("lat"), F.col("delivery_lon").alias("lon")).count()
    )
    cells = points.select(cell("lat").alias("y"), cell("lon").alias("x")).distinct().orderBy("y", "x").collect()
    grid = np.array([[row["y"], row["x"]] for row in cells], np.int64).reshape(-1, 2)
    site_lat, site_lon = ((grid.T + 0.5) / CELLS_PER_DEGREE)
    metres_per_second = km_per_hour / 3.6

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearer, saved = np.zeros(len(grid)), np.zeros(len(grid))
        step = max(1, BLOCK // max(1, len(grid)))
        for batch in batches:
            lat, lon, count = (column.to_numpy().astype(float) for column in batch.columns)
            gained = distance_m(lat, lon, *origin)
            for at in range(0, len(lat), step):
                part = slice(at, at + step)
                gain = gained[part, None] - distance_m(lat[part, None], lon[part, None], site_lat, site_lon)
                nearer += count[part] @ (gain > 0)
                saved += count[part] @ np.maximum(gain, 0.0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(grid[:, 0]), pa.array(grid[:, 1]), pa.array(nearer.astype(np.int64)), pa.array(saved / metres_per_second)],
            ["y", "x", "nearer", "saved"],
        )

    sums = points.mapInArrow(compare, "y long, x long, nearer long, saved double").groupBy("y", "x").agg(
        F.sum("nearer").alias("orders_nearer"), F.sum("saved").alias("saved_seconds")
    )
    degrees = lambda column: (F.col(column).cast("decimal(9,0)") / CELLS_PER_DEGREE).cast("decimal(5,2)")
    return sums.select(degrees("y").alias("cell_lat"), degrees("x").alias("cell_lon"), "orders_nearer", "saved_seconds")
