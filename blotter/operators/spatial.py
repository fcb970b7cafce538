"""Polygon filters, study-area membership and density grids.

Points are tested against polygons with native expressions
(``blotter.functions.geometry``).  Membership in a table of polygons is a
grid-indexed equi-join, never a cross join: each polygon is listed under
the few cells that its bounding box touches on a grid that fits its size,
each point looks up its cell on every grid in use, and only the polygons of
those cells are tested exactly.  The polygon side is
broadcast when its size, measured before planning, is under a limit;
otherwise both sides shuffle on the cell and adaptive execution splits a
hot cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    DOWNTOWN_RING,
    UNROLL_LIMIT,
    Ring,
    edge_terms,
    closed_ring_column,
    ring_column_contains,
    ring_contains,
    ring_has_area,
)
from blotter.functions.calendar import weekday_of

DEFAULT_CELL_SIZE = 0.005
#: Index grids have cells of ``GRID_STEP ** level`` degrees.
GRID_STEP = 4.0
FINEST_LEVEL = -8
BROADCAST_CELL_BYTES = 64 * 1024 * 1024


def tag_region(df: DataFrame, ring: Ring = DOWNTOWN_RING,
               keys: tuple[str, ...] = ("feed", "record_id", "incident_id")) -> DataFrame:
    """Every row with ``in_region`` (null for a null point) and its calendar date."""
    return df.select(*keys, "lon", "lat",
                     ring_contains(F.col("lon"), F.col("lat"), ring).alias("in_region"),
                     F.to_date("occurred_at").alias("date"))


def filter_in_polygon(df: DataFrame, ring: Ring = DOWNTOWN_RING) -> DataFrame:
    """Rows strictly inside the ring; boundary points are excluded."""
    return df.where(ring_contains(F.col("lon"), F.col("lat"), ring))


def region_weekday_rows(tagged: DataFrame, weekday: int = 6) -> DataFrame:
    """Tagged rows inside the region on one weekday (Monday = 0)."""
    return tagged.where(F.col("in_region") & (weekday_of(F.col("date")) == weekday))


def region_weekday_counts(df: DataFrame, ring: Ring = DOWNTOWN_RING, weekday: int = 6) -> DataFrame:
    """``date, n``: rows inside the region on each date of one weekday, in date order."""
    rows = region_weekday_rows(tag_region(df, ring), weekday)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("n")).orderBy("date")


def region_flag_counts(tagged: DataFrame) -> DataFrame:
    """``in_region, n``: rows per value of the region flag (null when a point is null)."""
    return tagged.groupBy("in_region").agg(F.count(F.lit(1)).alias("n"))


def _grid_cell(coordinate: Column, level: Column) -> Column:
    return F.floor(coordinate / F.pow(F.lit(GRID_STEP), level))


def area_cells(areas: DataFrame) -> DataFrame:
    """One row per area and grid cell (``level, cell_x, cell_y``) that its bounding box touches.

    Cells are at least half as wide as the box, so an area of any size has
    nine rows at most.  Rings are normalised (closing vertex dropped); null
    rings and rings without area are left out, as they contain nothing.  Each
    row carries the ring and its bounding box.
    """
    ring = closed_ring_column(F.col("ring"))
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.ceil(F.log(extent / 2) / F.log(F.lit(GRID_STEP))).cast("int")
    cells = lambda axis: F.sequence(*(_grid_cell(F.col(f"{end}_{axis}"), F.col("level")) for end in ("min", "max")))
    return (areas.select("area_id", ring.alias("ring"))
            .where(ring_has_area(F.col("ring")))
            .select("area_id", "ring",
                    F.array_min(F.col("ring.lon")).alias("min_lon"),
                    F.array_max(F.col("ring.lon")).alias("max_lon"),
                    F.array_min(F.col("ring.lat")).alias("min_lat"),
                    F.array_max(F.col("ring.lat")).alias("max_lat"))
            .withColumn("level", F.greatest(level, F.lit(FINEST_LEVEL)))
            .withColumn("cell_x", F.explode(cells("lon")))
            .withColumn("cell_y", F.explode(cells("lat"))))


def _edge_columns(max_vertices: int) -> dict[str, Column]:
    """Each ring edge as four plain columns (null past the ring's last edge)."""
    ring, n = F.col("ring"), F.size("ring")
    cols = {}
    for i in range(max_vertices):
        p, q = ring[i], ring[F.lit(i + 1) % n]
        present = F.lit(i) < n
        for name, value in (("x1", p["lon"]), ("y1", p["lat"]), ("x2", q["lon"]), ("y2", q["lat"])):
            cols[f"e{i}_{name}"] = F.when(present, value)
    return cols


def _edges_contain(lon: Column, lat: Column, max_vertices: int) -> Column:
    """Containment from the flat edge columns, behind a bounding-box test."""
    crossings, on_any = F.lit(0), F.lit(False)
    for i in range(max_vertices):
        x1, y1, x2, y2 = (F.col(f"e{i}_{k}") for k in ("x1", "y1", "x2", "y2"))
        crossed, on_edge = edge_terms(lon, lat, x1, y1, x2, y2)
        crossings = crossings + F.when(crossed, 1).otherwise(0)
        on_any = on_any | F.coalesce(on_edge, F.lit(False))
    in_box = ((lon > F.col("min_lon")) & (lon < F.col("max_lon"))
              & (lat > F.col("min_lat")) & (lat < F.col("max_lat")))
    return F.when(~in_box, F.lit(False)).otherwise(((crossings % 2) == 1) & ~on_any)


def points_in_areas(points: DataFrame, areas: DataFrame,
                    broadcast_bytes: int = BROADCAST_CELL_BYTES) -> DataFrame:
    """``points`` rows joined to every area that strictly contains them.

    Adds ``area_id``; a point inside overlapping areas appears once per area.
    Rings of up to ``UNROLL_LIMIT`` vertices are tested with generated code
    over flat edge columns; larger rings use a higher-order function.
    """
    cells = area_cells(areas)
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("ring")).alias("v"),
                      F.sort_array(F.collect_set("level")).alias("levels")).first()
    max_vertices = stats["v"] or 0
    unrolled = max_vertices <= UNROLL_LIMIT
    if unrolled:
        cells = cells.withColumns(_edge_columns(max_vertices)).drop("ring")
    # Size of the polygon side: one row per (area, cell) holding its edges.
    if stats["n"] * (32 * max_vertices + 64) <= broadcast_bytes:
        cells = F.broadcast(cells)
    keyed = (points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
             .withColumn("level", F.explode(F.array(*map(F.lit, stats["levels"])).cast("array<int>")))
             .withColumn("cell_x", _grid_cell(F.col("lon"), F.col("level")))
             .withColumn("cell_y", _grid_cell(F.col("lat"), F.col("level"))))
    joined = keyed.join(cells, ["level", "cell_x", "cell_y"], "inner")
    lon, lat = F.col("lon"), F.col("lat")
    inside = _edges_contain(lon, lat, max_vertices) if unrolled else ring_column_contains(lon, lat, F.col("ring"))
    return joined.where(inside).select(*points.columns, "area_id")


def incidents_per_area(points: DataFrame, areas: DataFrame) -> DataFrame:
    """``area_id, area_name, area_kind, n`` for every area, 0 when empty."""
    return members_per_area(points_in_areas(points.select("lon", "lat"), areas), areas)


def members_per_area(inside: DataFrame, areas: DataFrame) -> DataFrame:
    """The counts of ``incidents_per_area`` from rows that ``points_in_areas`` already placed."""
    n = inside.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"))
    return (areas.select("area_id", "area_name", "area_kind")
            .join(n, "area_id", "left")
            .select("area_id", "area_name", "area_kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def density_grid(df: DataFrame, cell_size: float = DEFAULT_CELL_SIZE, *extra_keys: str) -> DataFrame:
    """``cell_x, cell_y, n`` with ``cell = floor(coordinate / cell_size)``."""
    return (df.groupBy(*extra_keys,
                       F.floor(F.col("lon") / F.lit(cell_size)).cast("bigint").alias("cell_x"),
                       F.floor(F.col("lat") / F.lit(cell_size)).cast("bigint").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n")))
