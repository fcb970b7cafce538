"""Hotspot clustering jobs over the trimmed table.

A job fits k-means once (MLlib, distributed) and evaluates everything else
with expressions over the k centres.  ``HotspotModel`` keeps the centres so
the refresh job fits once for all hotspot reports.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import clustering as C
from blotter.operators import density
from blotter.operators import reports as R
from blotter.operators.spatial import DEFAULT_CELL_SIZE, density_grid
from blotter.plans.stages import IncidentTables, tables_for, written

DEFAULT_K = 3
DEFAULT_SEED = 1
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
ELBOW_KS = tuple(range(2, 10))


def hotspot_centers(t: IncidentTables, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> C.Centers:
    """Centres of k-means on trimmed (lon, lat), cached on the tables object."""
    cache = t.__dict__.setdefault("_centers", {})
    if (k, seed) not in cache:
        cache[(k, seed)] = C.fit_centers(t.trimmed.select("lon", "lat"), k, seed)
    return cache[(k, seed)]


def location_features(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """``features = [lon, lat]`` for every trimmed row."""
    return C.location_features(tables_for(spark, data_dir, tables).trimmed)


def scaled_location_features(spark: SparkSession, data_dir: str,
                             tables: IncidentTables | None = None) -> DataFrame:
    """Features and features divided by each axis's sample standard deviation."""
    t = tables_for(spark, data_dir, tables)
    return C.scale_features(t.trimmed, C.axis_deviations(t.trimmed))


def sample_incidents(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                     fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable ten-percent sample of trimmed rows, for fast model selection."""
    return C.sample_rows(tables_for(spark, data_dir, tables).trimmed, fraction, seed)


def _assigned(t: IncidentTables, centers: C.Centers) -> DataFrame:
    return C.assign_clusters(t.trimmed, centers, keep=("feed", "record_id", "lon", "lat", "category", "occurred_at"))


_CLUSTER_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center_lon", T.DoubleType(), False),
    T.StructField("center_lat", T.DoubleType(), False),
    T.StructField("n", T.LongType(), False),
])


@contextmanager
def _trimmed_passes(t: IncidentTables, owned: bool, *columns: str) -> Iterator[None]:
    """Cache merged and some columns of trimmed for several passes, when the job owns the tables."""
    if not owned:
        yield
        return
    with t.cached("merged"):
        t.__dict__["trimmed"] = t.trimmed.select(*columns)
        with t.cached("trimmed"):
            yield


def _parsed_once(spark: SparkSession, data_dir: str, tables: IncidentTables | None) -> IncidentTables:
    """``tables``, or new ones whose merged stage is written, so that fences, fit and report don't parse the feeds again."""
    if tables is None:
        tables = IncidentTables(spark, data_dir)
        tables.__dict__["merged"] = written(tables.merged, spark, "merged")
    return tables


def hotspot_clusters(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                     k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means centres on incident locations with the number of incidents nearest each.

    The result has k rows (model-sized), so it is computed inside the job.
    """
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "lon", "lat"):
        centers = hotspot_centers(t, k, seed)
        sizes = {r.cluster: r.n for r in R.counts(C.assign_clusters(t.trimmed, centers, keep=("lon", "lat")), "cluster").collect()}
    rows = [(i, x, y, sizes.get(i, 0)) for i, (x, y) in enumerate(centers)]
    return spark.createDataFrame(rows, _CLUSTER_SCHEMA)


def assign_hotspot_clusters(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                            k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every trimmed row labelled with its nearest hotspot centre."""
    t = _parsed_once(spark, data_dir, tables)
    centers = hotspot_centers(t, k, seed)
    return C.assign_clusters(t.trimmed, centers, keep=("feed", "record_id", "lon", "lat"))


def _one_row(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


_CENTERS_FIELD = T.StructField("centers", C.CENTER_TYPE, False)


def hotspot_cost(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                 k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Summed squared distance of trimmed rows to their nearest centre, and the RMSE."""
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "lon", "lat"):
        centers = hotspot_centers(t, k, seed)
        n, cost = C.cost_of(t.trimmed, {k: centers})[k]
    schema = T.StructType([T.StructField("k", T.IntegerType(), False), _CENTERS_FIELD,
                           T.StructField("n", T.LongType(), False), T.StructField("cost", T.DoubleType(), False),
                           T.StructField("rmse", T.DoubleType(), True)])
    rmse = (cost / n) ** 0.5 if n else None
    return _one_row(spark, [(k, [(x, y) for x, y in centers], n, cost, rmse)], schema)


def _elbow(t: IncidentTables, scaled: bool, ks=ELBOW_KS, fraction: float = SAMPLE_FRACTION,
           sample_seed: int = SAMPLE_SEED, seed: int = DEFAULT_SEED) -> list[tuple]:
    trimmed = t.trimmed
    if scaled:
        s_lon, s_lat = C.axis_deviations(trimmed)
        lon_s, lat_s = C.scaled_axes((s_lon, s_lat))
        points = trimmed.select("feed", "record_id", lon_s.alias("lon"), lat_s.alias("lat"))
    else:
        points = trimmed.select("feed", "record_id", "lon", "lat")
    sample = C.sample_rows(points, fraction, sample_seed).select("lon", "lat")
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_sample = sample.count()
        fits = C.fit_many(sample, ks, seed)
    finally:
        sample.unpersist()
    costs = C.cost_of(points, fits)
    rows = []
    for k in ks:
        n, cost = costs[k]
        rows.append((k, n_sample, [(x, y) for x, y in fits[k]], cost, (cost / n) ** 0.5 if n else None))
    return rows


_ELBOW_SCHEMA = T.StructType([T.StructField("k", T.IntegerType(), False),
                              T.StructField("n_sample", T.LongType(), False), _CENTERS_FIELD,
                              T.StructField("cost", T.DoubleType(), False),
                              T.StructField("rmse", T.DoubleType(), True)])


def kmeans_elbow(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """For k = 2..9: fit on the sample, cost on all trimmed rows, to choose k."""
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "feed", "record_id", "lon", "lat"):
        return _one_row(spark, _elbow(t, scaled=False), _ELBOW_SCHEMA)


def kmeans_elbow_scaled(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """The elbow sweep on standard-deviation-scaled locations (scaled units)."""
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "feed", "record_id", "lon", "lat"):
        return _one_row(spark, _elbow(t, scaled=True), _ELBOW_SCHEMA)


def hotspot_silhouette(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                       k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean silhouette of the hotspot clustering with squared Euclidean distance."""
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "lon", "lat"):
        centers = hotspot_centers(t, k, seed)
        score = C.silhouette(C.assign_clusters(t.trimmed, centers, keep=("lon", "lat")))
    schema = T.StructType([T.StructField("k", T.IntegerType(), False), _CENTERS_FIELD,
                           T.StructField("silhouette", T.DoubleType(), False)])
    return _one_row(spark, [(k, [(x, y) for x, y in centers], score)], schema)


def rank_hotspots(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                  k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hotspot clusters ranked by incident count, with their share of trimmed rows."""
    clusters = hotspot_clusters(spark, data_dir, tables, k, seed)
    everything = Window.partitionBy()
    return clusters.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("cluster"))).cast("int").alias("rank"),
        "cluster", "center_lon", "center_lat", "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
    )


def cluster_density_grid(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                         cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Grid-cell counts split by hotspot cluster, the data behind the cluster map."""
    t = _parsed_once(spark, data_dir, tables)
    assigned = _assigned(t, hotspot_centers(t))
    return density_grid(assigned, cell_size, "cluster")


def hotspot_hourly_profile(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Counts by hour of day within each hotspot cluster, with the share of the cluster."""
    t = _parsed_once(spark, data_dir, tables)
    hourly = R.counts(_assigned(t, hotspot_centers(t)), "cluster", F.hour("occurred_at").alias("hour"))
    return hourly.select("cluster", "hour", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("cluster"))).alias("share"))


def hotspot_category_mix(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """The three most frequent categories in each hotspot cluster."""
    t = _parsed_once(spark, data_dir, tables)
    counted = R.counts(_assigned(t, hotspot_centers(t)), "cluster", "category")
    return R.top_n_per_group(counted, "cluster", "category", 3)


def hotspot_drift_by_year(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                          k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means hotspot centres fitted separately for each year, to see whether hotspots move.

    One row per (year, cluster): clusters are numbered within each year by
    centre longitude, then latitude; ``n`` counts that year's trimmed rows
    nearest the centre.  The years' fits run as concurrent jobs.
    """
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "occurred_at", "lon", "lat"):
        points = t.trimmed.select(F.year("occurred_at").alias("year"), "lon", "lat")
        years = sorted(r.year for r in points.select("year").distinct().collect())
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(years)))) as pool:
            futures = {y: pool.submit(C.fit_centers, points.where(F.col("year") == y), k, seed) for y in years}
            fits = {y: f.result() for y, f in futures.items()}
        rows = []
        for y, centers in fits.items():
            cluster, _ = C.nearest_center(F.col("lon"), F.col("lat"), centers)
            sizes = {r.c: r.n for r in points.where(F.col("year") == y).groupBy(cluster.alias("c"))
                     .agg(F.count(F.lit(1)).alias("n")).collect()}
            rows += [(y, i, cx, cy, sizes.get(i, 0)) for i, (cx, cy) in enumerate(centers)]
    schema = T.StructType([T.StructField("year", T.IntegerType(), False), *_CLUSTER_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def dense_hotspots(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None,
                   radius: float = 0.002, one_in: int = 200) -> DataFrame:
    """Every trimmed row with the densely packed area that it belongs to, null for scattered incidents."""
    write = lambda df, label: written(df, spark, label)
    t = tables_for(spark, data_dir, tables)
    with _trimmed_passes(t, tables is None, "feed", "record_id", "lon", "lat"):
        points = t.trimmed.select("feed", "record_id", "lon", "lat")
        points = write(points, "trimmed-places") if tables is None else points
    return density.dense_hotspots(points, write, radius, one_in).select("feed", "record_id", "hotspot")
