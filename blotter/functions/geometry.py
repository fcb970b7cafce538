"""Planar point-in-polygon tests as native Spark expressions.

Containment uses the crossing-number rule on raw degrees.  For each edge
(x1, y1) -> (x2, y2) let ``c = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)``.
The edge is crossed by the ray to the east when ``y1 <= lat < y2 and c > 0``
or ``y2 <= lat < y1 and c < 0``; the point lies on the edge when ``c = 0``
inside the edge's bounding box.  A point is inside when it crosses an odd
number of edges and lies on none, so boundaries count as outside and the
result ignores ring direction and starting vertex.  The rule needs no
division and works for concave rings.

``ring_contains`` unrolls a fixed ring into one expression (fast, fully
code-generated); ``ring_column_contains`` evaluates a ring stored in a
column with higher-order functions, for polygon tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Ring = Sequence[tuple[float, float]]

# The downtown study polygon as (lon, lat) vertices in ring order; it is
# concave at its fourth vertex.
DOWNTOWN_RING: tuple[tuple[float, float], ...] = (
    (-122.407050, 37.797844),
    (-122.398205, 37.798937),
    (-122.397808, 37.798519),
    (-122.396759, 37.795541),
    (-122.395145, 37.794233),
    (-122.404677, 37.786599),
)


def normalize_ring(ring: Ring | None) -> list[tuple[float, float]]:
    """Drop a closing vertex equal to the first; empty when no area is possible."""
    if not ring:
        return []
    pts = [(float(x), float(y)) for x, y in ring]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    if len(set(pts)) < 3:
        return []
    return pts


def edge_terms(lon: Column, lat: Column, x1, y1, x2, y2) -> tuple[Column, Column]:
    c = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
    crossed = (((y1 <= lat) & (lat < y2) & (c > 0))
               | ((y2 <= lat) & (lat < y1) & (c < 0)))
    on_edge = ((c == 0)
               & (lon >= F.least(x1, x2)) & (lon <= F.greatest(x1, x2))
               & (lat >= F.least(y1, y2)) & (lat <= F.greatest(y1, y2)))
    return crossed, on_edge


def ring_contains(lon: Column, lat: Column, ring: Ring) -> Column:
    """True when (lon, lat) lies strictly inside a fixed ring; null for a null point.

    A bounding-box test guards the edge terms, so points far from the
    polygon cost two comparisons.
    """
    pts = normalize_ring(ring)
    null_point = lon.isNull() | lat.isNull()
    if not pts:
        return F.when(null_point, F.lit(None).cast("boolean")).otherwise(F.lit(False))
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    crossings = F.lit(0)
    on_any = F.lit(False)
    for i, (x1, y1) in enumerate(pts):
        x2, y2 = pts[(i + 1) % len(pts)]
        crossed, on_edge = edge_terms(lon, lat, F.lit(x1), F.lit(y1), F.lit(x2), F.lit(y2))
        crossings = crossings + F.when(crossed, 1).otherwise(0)
        on_any = on_any | on_edge
    in_box = (lon > min(xs)) & (lon < max(xs)) & (lat > min(ys)) & (lat < max(ys))
    inside = ((crossings % 2) == 1) & ~on_any
    return (F.when(null_point, F.lit(None).cast("boolean"))
            .when(~in_box, F.lit(False))
            .otherwise(inside))


def closed_ring_column(ring: Column) -> Column:
    """A ring column without a closing vertex that repeats the first."""
    n = F.size(ring)
    return F.when(
        (n > 1) & (F.get(ring, 0) == F.get(ring, n - 1)),
        F.slice(ring, 1, n - 1),
    ).otherwise(ring)


def ring_has_area(ring: Column) -> Column:
    """False for a null ring or one with fewer than three distinct vertices."""
    return F.coalesce(F.size(F.array_distinct(ring)) >= 3, F.lit(False))


# Polygon tables whose rings have at most this many vertices are tested
# with unrolled expressions over flat edge columns.
UNROLL_LIMIT = 64


def ring_column_contains(lon: Column, lat: Column, ring: Column) -> Column:
    """Containment for a ring held in a column of ``array<struct<lon, lat>>``.

    The ring must already be normalised with ``closed_ring_column``; rings
    without area contain nothing.  A higher-order ``aggregate`` walks the
    edges, so rings of any size work (tables of small rings are better
    served by ``operators.spatial.points_in_areas``, which unrolls them).
    """
    n = F.size(ring)

    def step(acc: Column, i: Column) -> Column:
        p = ring[i]
        q = ring[(i + 1) % n]
        crossed, on_edge = edge_terms(lon, lat, p["lon"], p["lat"], q["lon"], q["lat"])
        return F.struct(
            (acc["crossings"] + F.when(crossed, 1).otherwise(0)).alias("crossings"),
            (acc["on_edge"] | on_edge).alias("on_edge"),
        )

    init = F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("on_edge"))
    result = F.aggregate(F.sequence(F.lit(0), n - 1), init, step)
    inside = ((result["crossings"] % 2) == 1) & ~result["on_edge"]
    return (F.when(lon.isNull() | lat.isNull(), F.lit(None).cast("boolean"))
            .when(~ring_has_area(ring), F.lit(False))
            .otherwise(inside))


def ring_area(ring: Column) -> Column:
    """Planar area of a ring column (shoelace formula, square degrees).

    The ring must already be normalised with ``closed_ring_column``; a null
    ring or one without area gives 0.
    """
    n = F.size(ring)

    def step(acc: Column, i: Column) -> Column:
        p = ring[i]
        q = ring[(i + 1) % n]
        return acc + (p["lon"] * q["lat"] - q["lon"] * p["lat"])

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), step)
    return F.when(ring_has_area(ring), F.abs(twice) / F.lit(2.0)).otherwise(F.lit(0.0))
