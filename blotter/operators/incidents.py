"""Incidents rather than offence rows: one row each, a count cube, and shared locations."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INCIDENT_KEY = ("feed", "incident_id")
#: The point that the feeds deliver for an unknown place.
PLACEHOLDER_POINT = (-120.5, 90.0)
CUBE_DIMENSIONS = ("year", "district", "category", "hour")
#: Incidents with up to so many cells are made distinct as lists.
LISTED_CELLS = 32


def is_located(lon: Column, lat: Column) -> Column:
    """Whether a row names a real place."""
    x, y = PLACEHOLDER_POINT
    return lon.isNotNull() & lat.isNotNull() & ~((lon == x) & (lat == y))


def incident_table(clean: DataFrame) -> DataFrame:
    """One row per incident: its earliest row, the number of offences and their categories.

    The lead row comes from a ``min`` over a struct of (time, record id), so
    a number that many rows share is reduced before the shuffle.
    """
    lead = F.min(F.struct("occurred_at", "record_id", "district", "lon", "lat"))
    return (clean.groupBy(*INCIDENT_KEY)
            .agg(lead.alias("lead"), F.count(F.lit(1)).alias("n_offences"),
                 F.sort_array(F.collect_set("category")).alias("categories"))
            .select(*INCIDENT_KEY, "lead.record_id", "lead.district", "lead.lon", "lead.lat", "lead.occurred_at",
                    "n_offences", "categories"))


def count_cube(clean: DataFrame) -> DataFrame:
    """Rows and distinct incidents for every subset of year, district, category and hour.

    A dimension outside the subset is null.  Rows shrink to one per incident
    and cell, then to a list of cells per incident.  A short list gives its
    distinct cells of every subset at once, so they are summed as they arise;
    only long lists are spread out and grouped.  What holds for single cells
    alike, row counts and incidents with one cell, is summed for these first
    and for the subsets last.
    """
    cells = (clean.withColumn("year", F.year("occurred_at")).withColumn("hour", F.hour("occurred_at"))
             .groupBy(*INCIDENT_KEY, *CUBE_DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
             .repartition(*INCIDENT_KEY))
    types, keys = dict(cells.dtypes), ["subset", *CUBE_DIMENSIONS]
    subsets = list(enumerate(product((True, False), repeat=len(CUBE_DIMENSIONS))))

    def entry(i: int, of: Callable[[str], Column], n: Column, alone: Column, several: Column) -> Column:
        """A cell of subset ``i``, with its rows, incidents of one cell and incidents of several."""
        values = [(of(d) if kept else F.lit(None).cast(types[d])).alias(d) for d, kept in zip(CUBE_DIMENSIONS, subsets[i][1])]
        return F.struct(F.lit(i).alias("subset"), *values, *[
            c.cast("bigint").alias(name) for c, name in ((n, "n"), (alone, "alone"), (several, "several"))])

    none, one = F.lit(0), F.lit(1)
    incidents = cells.groupBy(*INCIDENT_KEY).agg(F.collect_list(F.struct(*CUBE_DIMENSIONS, "n")).alias("cells"))
    single = (F.size("cells") == 1).cast("int")
    rows = F.transform("cells", lambda c: entry(0, c.getField, c["n"], single, none))
    listed = lambda i: F.array_distinct(F.transform("cells", lambda c: entry(i, c.getField, none, none, one)))
    distinct = F.flatten(F.array(*[listed(i) for i, _ in subsets]))
    short = (incidents.where(F.size("cells") <= LISTED_CELLS)
             .select(F.explode(F.when(single == 1, rows).otherwise(F.concat(rows, distinct))).alias("e")).select("e.*"))
    spread = F.explode(F.array(*[entry(i, F.col, F.col("n") if i == 0 else none, none, none) for i, _ in subsets]))
    long = (incidents.where(F.size("cells") > LISTED_CELLS).select(*INCIDENT_KEY, F.inline("cells"))
            .select(*INCIDENT_KEY, spread.alias("e")).select(*INCIDENT_KEY, "e.*").groupBy(*INCIDENT_KEY, *keys)
            .agg(F.sum("n").alias("n"), F.sum("alone").alias("alone"), F.lit(1).cast("bigint").alias("several")))
    sums = (short.union(long.select(short.columns)).groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in ("n", "alone", "several")]))
    own = F.struct(*keys, "n", "alone", "several")
    everywhere = F.array(*[entry(i, F.col, F.col("n"), F.col("alone"), F.col("several") if i == 0 else none) for i, _ in subsets])
    return (sums.select(F.explode(F.when(F.col("subset") == 0, everywhere).otherwise(F.array(own))).alias("e")).select("e.*")
            .groupBy(*keys).agg(F.sum("n").alias("n"), F.sum(F.col("alone") + F.col("several")).alias("n_incidents"))
            .drop("subset"))


def fill_locations(merged: DataFrame) -> DataFrame:
    """Give unlocated rows the point of their incident where its located rows all name the same one.

    Adds ``location_source``: ``delivered``, ``incident`` or ``none``.  Only
    unlocated rows are joined.
    """
    located = is_located(F.col("lon"), F.col("lat"))
    point = F.struct("lon", "lat")
    points = (merged.where(located).groupBy(*INCIDENT_KEY)
              .agg(F.min(point).alias("point"), F.max(point).alias("other"))
              .where(F.col("point") == F.col("other")).drop("other"))
    found = F.col("point").isNotNull()
    filled = (merged.where(~located).join(points, list(INCIDENT_KEY), "left")
              .withColumn("lon", F.when(found, F.col("point.lon")).otherwise(F.col("lon")))
              .withColumn("lat", F.when(found, F.col("point.lat")).otherwise(F.col("lat")))
              .withColumn("location_source", F.when(found, "incident").otherwise("none")))
    delivered = merged.where(located).withColumn("location_source", F.lit("delivered"))
    return delivered.unionByName(filled.select(*delivered.columns))
