"""Point validity, a flat hexagon grid and great-circle distance as column arithmetic.

The flat grid stands in for H3 where the H3 library is absent: points are projected to metres
around an origin (by default the service-area centre) and snapped to pointy-top hexagons in
axial coordinates. Cell edges grow by a factor of sqrt(7) per resolution step, roughly as H3's
do. The projection suits one city, not the globe; these are not H3 cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used by the projection and by distances.
EARTH_RADIUS_M = 6371008.8
# Default grid origin: the service-area centre (latitude, longitude).
ORIGIN_LAT = 53.3498
ORIGIN_LON = -6.2603
# Vehicles do not get farther than this from the origin, in metres.
AREA_M = 50_000.0
# Hexagon edge in metres at resolution 9; each coarser step multiplies it by sqrt(7).
EDGE_AT_RES9_M = 200.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def valid_point(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True when both coordinates are non-NULL, finite and inside their ranges."""
    la, lo = _c(lat), _c(lon)
    return (
        la.isNotNull() & lo.isNotNull()
        & ~F.isnan(la) & ~F.isnan(lo)
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    )


def in_service_area(lat: Column | str = "lat", lon: Column | str = "lon", area_m: float = AREA_M) -> Column:
    """True for a valid point within ``area_m`` of the grid's origin; others are bad fixes."""
    return valid_point(lat, lon) & (great_circle_m(lat, lon, F.lit(ORIGIN_LAT), F.lit(ORIGIN_LON)) <= area_m)


def hex_edge_m(resolution: int) -> float:
    """Hexagon edge length in metres for a grid resolution."""
    return EDGE_AT_RES9_M * math.sqrt(7.0) ** (9 - resolution)


def planar_hex(
    lat: Column | str = "lat",
    lon: Column | str = "lon",
    resolution: int = 9,
    origin_lat: float = ORIGIN_LAT,
    origin_lon: float = ORIGIN_LON,
) -> tuple[Column, Column]:
    """Axial ``(hex_q, hex_r)`` cell columns of the flat grid; NULL for invalid points.

    A single-expression form for use inside other expressions; :func:`with_planar_hex`
    computes the same cells in stages and is cheaper on whole tables.
    """
    la, lo = _c(lat), _c(lon)
    x, y = _projected(la, lo, origin_lat, origin_lon)
    hq, hr = _cube_round(*_axial(x, y, resolution))
    ok = valid_point(la, lo)
    return (F.when(ok, hq.cast("long")), F.when(ok, hr.cast("long")))


def _projected(la: Column, lo: Column, origin_lat: float, origin_lon: float) -> tuple[Column, Column]:
    x = F.lit(EARTH_RADIUS_M) * F.radians(lo - F.lit(origin_lon)) * F.lit(math.cos(math.radians(origin_lat)))
    y = F.lit(EARTH_RADIUS_M) * F.radians(la - F.lit(origin_lat))
    return x, y


def _axial(x: Column, y: Column, resolution: int) -> tuple[Column, Column]:
    edge = hex_edge_m(resolution)
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - y / F.lit(3.0)) / F.lit(edge)
    r = (F.lit(2.0 / 3.0) * y) / F.lit(edge)
    return q, r


def _cube_round(q: Column, r: Column) -> tuple[Column, Column]:
    """Cube rounding: round q, r and s = -q - r half up, then recompute the coordinate that
    moved most from the other two so that q + r + s = 0 holds."""
    s = -q - r
    rq, rr, rs = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    return F.when(fix_q, -rr - rs).otherwise(rq), F.when(fix_r, -rq - rs).otherwise(rr)


def with_planar_hex(
    df,
    lat: str = "lat",
    lon: str = "lon",
    resolution: int = 9,
    origin_lat: float = ORIGIN_LAT,
    origin_lon: float = ORIGIN_LON,
):
    """Add ``hex_q`` and ``hex_r`` to ``df``, computing projection, axial coordinates and
    rounding as separate steps so each intermediate value is computed once per row."""
    x, y = _projected(F.col(lat), F.col(lon), origin_lat, origin_lon)
    staged = df.withColumns({"_hex_x": x, "_hex_y": y})
    q, r = _axial(F.col("_hex_x"), F.col("_hex_y"), resolution)
    staged = staged.withColumns({"_hex_fq": q, "_hex_fr": r})
    hq, hr = _cube_round(F.col("_hex_fq"), F.col("_hex_fr"))
    ok = valid_point(lat, lon)
    return staged.withColumns({"hex_q": F.when(ok, hq.cast("long")), "hex_r": F.when(ok, hr.cast("long"))}).drop(
        "_hex_x", "_hex_y", "_hex_fq", "_hex_fr"
    )


def great_circle_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance in metres on a sphere of radius :data:`EARTH_RADIUS_M`."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
