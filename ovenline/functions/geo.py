"""Geographic column expressions: distances, interpolation, polygons."""

from __future__ import annotations


import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark import cloudpickle

# Python tasks receive this module by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The shop's location (lat, lon).
SHOP_LAT = 12.978268132410502
SHOP_LON = 77.59408889388118

# Mean earth radius in metres for spherical distances.
EARTH_RADIUS_M = 6371008.8

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

# Delivery area polygon as (lat, lon) vertices; the first vertex is listed twice.
DELIVERY_AREA = (
    (13.068435398495534, 77.49105088969723),
    (13.068435398495534, 77.49105088969723),
    (12.990166178540756, 77.47525804301755),
    (12.911872285691553, 77.48143785258786),
    (12.875058978354334, 77.5164567734863),
    (12.8596627183304, 77.60778062602536),
    (12.901163518471398, 77.7087175156738),
    (12.960056055140743, 77.72245042583005),
    (12.984813534241871, 77.75334947368161),
    (13.013582640465126, 77.7251970078613),
    (13.060408925722843, 77.64760606547848),
    (13.08314992060076, 77.65859239360348),
    (13.102879378644063, 77.61258714458005),
    (13.091844452767342, 77.55559556743161),
)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance on a sphere, in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def vincenty_inverse(lat1, lon1, lat2, lon2, max_rounds: int = 200, tol: float = 1e-12) -> np.ndarray:
    """Vincenty's inverse formula on WGS-84, vectorised; NaN where it does not converge."""
    a, f = WGS84_A, WGS84_F
    b = (1 - f) * a
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    out = np.full(lat1.shape, np.nan)
    valid = ~(np.isnan(lat1) | np.isnan(lon1) | np.isnan(lat2) | np.isnan(lon2))
    same = valid & (lat1 == lat2) & (lon1 == lon2)
    out[same] = 0.0
    todo = valid & ~same
    if not todo.any():
        return out
    U1 = np.arctan((1 - f) * np.tan(np.radians(lat1[todo])))
    U2 = np.arctan((1 - f) * np.tan(np.radians(lat2[todo])))
    L = np.radians(lon2[todo] - lon1[todo])
    sinU1, cosU1, sinU2, cosU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    done = np.zeros(L.shape, dtype=bool)
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros(L.shape)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_rounds):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            sin_sigma = np.sqrt((cosU2 * sin_lam) ** 2 + (cosU1 * sinU2 - sinU1 * cosU2 * cos_lam) ** 2)
            cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, cosU1 * cosU2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha**2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha)
            C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
            lam_new = L + (1 - C) * f * sin_alpha * (
                sigma + C * sin_sigma * (cos_2sm + C * cos_sigma * (-1 + 2 * cos_2sm**2))
            )
            step = np.abs(lam_new - lam)
            lam = np.where(done, lam, lam_new)
            done |= step < tol
            if done.all():
                break
        u2 = cos2_alpha * (a * a - b * b) / (b * b)
        A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        d_sigma = B * sin_sigma * (
            cos_2sm
            + B / 4 * (cos_sigma * (-1 + 2 * cos_2sm**2) - B / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2))
        )
        dist = b * A * (sigma - d_sigma)
    dist = np.where(done, dist, np.nan)
    out[todo] = dist
    return out


@pandas_udf(T.DoubleType())
def _vincenty_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_inverse(lat1.to_numpy("float64", na_value=np.nan), lon1.to_numpy("float64", na_value=np.nan),
                                      lat2.to_numpy("float64", na_value=np.nan), lon2.to_numpy("float64", na_value=np.nan)))


def vincenty_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance on the WGS-84 ellipsoid in metres; null when it does not converge."""
    d = _vincenty_udf(lat1.cast("double"), lon1.cast("double"), lat2.cast("double"), lon2.cast("double"))
    return F.when(~F.isnan(d), d)


def great_circle_legs(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> dict[str, Column]:
    """Per-trip constants of the great circle from point 1 to point 2 on a sphere.

    The endpoints as unit vectors and the angular distance ``d``; computed
    once per trip so each interpolated point costs two sines and two arc
    tangents.
    """
    p1, l1, p2, l2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    cos_d = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(l2 - l1)
    return {
        "_gc_d": F.acos(F.least(F.greatest(cos_d, F.lit(-1.0)), F.lit(1.0))),
        "_gc_x1": F.cos(p1) * F.cos(l1), "_gc_y1": F.cos(p1) * F.sin(l1), "_gc_z1": F.sin(p1),
        "_gc_x2": F.cos(p2) * F.cos(l2), "_gc_y2": F.cos(p2) * F.sin(l2), "_gc_z2": F.sin(p2),
    }


def point_on_leg(frac: Column, lat1: Column, lon1: Column) -> tuple[Column, Column]:
    """Point at ``frac`` along a leg whose :func:`great_circle_legs` columns are present."""
    d = F.col("_gc_d")
    sd = F.sin(d)
    a = F.sin((F.lit(1.0) - frac) * d) / sd
    b = F.sin(frac * d) / sd
    x = a * F.col("_gc_x1") + b * F.col("_gc_x2")
    y = a * F.col("_gc_y1") + b * F.col("_gc_y2")
    z = a * F.col("_gc_z1") + b * F.col("_gc_z2")
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    same = d == 0
    return F.when(same, lat1).otherwise(lat), F.when(same, lon1).otherwise(lon)


def strictly_inside(lat: Column, lon: Column, polygon=DELIVERY_AREA) -> Column:
    """Even-odd rule; points on an edge or vertex are not inside. Null coordinates give false."""
    verts = list(polygon)
    if verts[0] != verts[-1]:
        verts.append(verts[0])
    crossings = F.lit(0)
    on_edge = F.lit(False)
    for (y1, x1), (y2, x2) in zip(verts[:-1], verts[1:]):
        # y is latitude, x is longitude; the ray runs towards growing x.
        if y1 != y2:
            x_at = F.lit(x2 - x1) * (lat - F.lit(y1)) / F.lit(y2 - y1) + F.lit(x1)
            crosses = ((F.lit(y1) > lat) != (F.lit(y2) > lat)) & (lon < x_at)
            crossings = crossings + F.when(crosses, 1).otherwise(0)
        cross = F.lit(x2 - x1) * (lat - F.lit(y1)) - F.lit(y2 - y1) * (lon - F.lit(x1))
        within = (
            (lon >= min(x1, x2)) & (lon <= max(x1, x2)) & (lat >= min(y1, y2)) & (lat <= max(y1, y2))
        )
        on_edge = on_edge | ((cross == 0) & within)
    lats = [v[0] for v in verts]
    lons = [v[1] for v in verts]
    in_box = lat.between(min(lats), max(lats)) & lon.between(min(lons), max(lons))
    inside = in_box & (crossings % 2 == 1) & ~on_edge
    return F.coalesce(lat.isNotNull() & lon.isNotNull() & inside, F.lit(False))


def polygon_contains(lat: float, lon: float, polygon=DELIVERY_AREA) -> bool:
    """Plain-Python form of :func:`strictly_inside`, for checks on single points."""
    verts = list(polygon)
    if verts[0] != verts[-1]:
        verts.append(verts[0])
    inside = False
    for (y1, x1), (y2, x2) in zip(verts[:-1], verts[1:]):
        cross = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
        if cross == 0 and min(x1, x2) <= lon <= max(x1, x2) and min(y1, y2) <= lat <= max(y1, y2):
            return False
        if (y1 > lat) != (y2 > lat) and lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def point(lon: Column, lat: Column) -> Column:
    """A geographic point as ``struct<lon, lat>``."""
    return F.struct(lon.alias("lon"), lat.alias("lat"))


__all__ = [
    "SHOP_LAT", "SHOP_LON", "DELIVERY_AREA", "haversine_m", "vincenty_m", "vincenty_inverse",
    "great_circle_legs", "point_on_leg", "strictly_inside", "polygon_contains", "point",
]
