"""The staged incident tables and the jobs that build and write them.

Stages, each derived from the one before:

* ``legacy`` / ``current``: every delivered row conformed to canonical columns.
* ``snapshot``: the newest version of each current-feed record.
* ``merged``: all legacy rows plus the snapshot, tagged with their feed.
* ``corrected``: merged, with category spellings corrected.
* ``clean``: corrected rows with no missing value.
* ``trimmed``: clean rows inside interquartile fences computed on merged.

``IncidentTables`` builds them lazily, so a report over ``clean`` reads
only the columns it needs and Catalyst pushes its filters down.  The
refresh job calls ``keep_deliveries``, ``materialize`` and ``keep_shared`` to
write what several reports need once and read it back, which cuts lineage
before the many reports.
"""

from __future__ import annotations

from contextlib import contextmanager, nullcontext
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import drop_incomplete, normalize_labels, quarantine, union_feeds
from blotter.operators.conform import conform_current_feed, conform_legacy_feed
from blotter.operators.incidents import incident_table
from blotter.operators.profiling import stage_counts
from blotter.operators.quantiles import filter_within_fences, iqr_fences
from blotter.operators.snapshot import latest_by_key
from blotter.operators.spatial import points_in_areas
from blotter.session import new_run_dir, table_path
from blotter.sources.extract_store import append_new_versions, load_date_report, read_extracts, read_snapshot, replace_load_dates
from blotter.sources.feeds import read_current_feed, read_legacy_feed, read_study_areas

LEGACY_TABLE = "legacy_incidents"
CURRENT_TABLE = "current_incidents"
STUDY_AREA_TABLE = "study_areas"
#: Columns of the current feed that some reports need as delivered.
DELIVERED_DETAILS = ("resolution", "report_datetime")


class IncidentTables:
    """Lazily built stages over the feeds found in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._fences: dict | None = None

    def _path(self, name: str) -> str:
        return table_path(self.data_dir, name) if self.fmt == "parquet" else f"{self.data_dir}/{name}.{self.fmt}"

    @cached_property
    def legacy_source(self) -> DataFrame:
        return read_legacy_feed(self.spark, self._path(LEGACY_TABLE), self.fmt)

    @cached_property
    def current_source(self) -> DataFrame:
        return read_current_feed(self.spark, self._path(CURRENT_TABLE), self.fmt)

    @cached_property
    def study_areas(self) -> DataFrame:
        return read_study_areas(self.spark, self._path(STUDY_AREA_TABLE), self.fmt)

    @cached_property
    def legacy(self) -> DataFrame:
        return conform_legacy_feed(self.legacy_source)

    @cached_property
    def current(self) -> DataFrame:
        return conform_current_feed(self.current_source)

    @cached_property
    def snapshot(self) -> DataFrame:
        return latest_by_key(self.current, "record_id", "loaded_at")

    def snapshot_with(self, *details: str) -> DataFrame:
        """The snapshot with some of ``DELIVERED_DETAILS``."""
        if "detailed_snapshot" in self.__dict__:
            return self.__dict__["detailed_snapshot"].drop(*(c for c in DELIVERED_DETAILS if c not in details))
        return latest_by_key(conform_current_feed(self.current_source, keep=details), "record_id", "loaded_at")

    @cached_property
    def merged(self) -> DataFrame:
        return union_feeds(self.legacy, self.snapshot)

    def merged_columns(self, *names: str) -> DataFrame:
        """Some columns of merged; the snapshot then gathers only these from the feed."""
        if "merged" in self.__dict__ or "snapshot" in self.__dict__:
            return self.merged.select(*names)
        own = [n for n in names if n not in ("feed", "record_id")]
        newest = latest_by_key(self.current.select("record_id", "loaded_at", *own), "record_id", "loaded_at")
        tagged = lambda df, feed: df.withColumn("feed", F.lit(feed)).select(*names)
        return tagged(self.legacy, "legacy").unionByName(tagged(newest, "current"))

    @cached_property
    def corrected(self) -> DataFrame:
        return normalize_labels(self.merged)

    @cached_property
    def clean(self) -> DataFrame:
        return drop_incomplete(self.corrected)

    @property
    def fences(self) -> dict:
        """``{axis: (q1, q3, lo, hi)}`` computed once on the merged table."""
        if self._fences is None:
            self._fences = iqr_fences(self.merged_columns("lon", "lat"), ("lon", "lat"))
        return self._fences

    @cached_property
    def trimmed(self) -> DataFrame:
        return filter_within_fences(self.clean, self.fences)

    @cached_property
    def incidents(self) -> DataFrame:
        """One row per incident of the clean table."""
        return incident_table(self.clean)

    @cached_property
    def in_areas(self) -> DataFrame:
        """Place, category and time of clean rows, once for each study area that contains them."""
        return points_in_areas(self.clean.select("lon", "lat", "category", "occurred_at"), self.study_areas)

    def _keep(self, name: str, df: DataFrame, root: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        self.__dict__[name] = self.spark.read.parquet(f"{root}/{name}")
        return self.__dict__[name]

    def keep_deliveries(self, root: str) -> None:
        """Write the conformed current feed and its newest versions under ``root``, for the stages and reports on them."""
        delivered = self._keep("deliveries", conform_current_feed(self.current_source, keep=DELIVERED_DETAILS), root)
        self.__dict__["current"] = delivered.drop(*DELIVERED_DETAILS)
        newest = self._keep("detailed_snapshot", latest_by_key(delivered, "record_id", "loaded_at"), root)
        self.__dict__["snapshot"] = newest.drop(*DELIVERED_DETAILS)

    def keep_shared(self, root: str) -> None:
        """Write the tables that several reports derive from clean under ``root``."""
        for name in ("incidents", "in_areas"):
            self._keep(name, getattr(self, name), root)

    def materialize(self, root: str) -> "IncidentTables":
        """Write merged, clean and trimmed under ``root`` and read them back."""
        for name in ("merged", "clean", "trimmed"):
            self._keep(name, getattr(self, name), root)
            if name == "merged":
                self.__dict__["corrected"] = normalize_labels(self.__dict__["merged"])
        return self

    def persist_trimmed(self) -> DataFrame:
        """Keep the trimmed table for repeated passes (spills to disk)."""
        self.__dict__["trimmed"] = self.trimmed.persist(StorageLevel.MEMORY_AND_DISK)
        return self.trimmed

    @contextmanager
    def cached(self, *names: str):
        """Keep the named stages (memory, spilling to disk) for several passes.

        Stages derived later from a kept stage read it from the cache.  On
        exit the cache is released; use it around jobs whose results are
        computed inside the block.
        """
        kept = []
        for name in names:
            df = getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK)
            self.__dict__[name] = df
            kept.append(df)
        try:
            yield self
        finally:
            for df in kept:
                df.unpersist()


def written(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_legacy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy row conformed to canonical columns, written as a table.

    Coordinates are parsed as finite decimals (the placeholder point stays),
    and the date and time are read strictly as a wall-clock time.
    """
    return written(IncidentTables(spark, data_dir).legacy, spark, "legacy_conformed")


def ingest_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered current-feed row, revisions and copies included, conformed."""
    return IncidentTables(spark, data_dir).current


def current_feed_snapshot(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The newest version of each current-feed record, upserted into a snapshot table.

    Versions not stored yet are added to the store of extracts at ``table_dir`` (a
    new folder by default), and the snapshot is taken from it: an older load never
    replaces a newer one, and running again over the same extracts changes nothing.
    """
    store = table_dir or new_run_dir(spark, "extracts")
    append_new_versions(IncidentTables(spark, data_dir).current, store)
    return written(read_snapshot(spark, store), spark, "snapshot")


def store_extracts_by_load_date(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep all deliveries by load date and report what each date brought.

    A load date delivered again replaces only its own rows in the store at
    ``table_dir`` (a new folder by default).
    """
    store = table_dir or new_run_dir(spark, "extracts")
    replace_load_dates(IncidentTables(spark, data_dir).current, store)
    return load_date_report(read_extracts(spark, store))


def merge_incident_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows plus the current snapshot: the merged table all reports start from."""
    return written(IncidentTables(spark, data_dir).merged, spark, "merged")


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows with corrected category spellings and no missing value."""
    return written(IncidentTables(spark, data_dir).clean, spark, "clean")


def trim_coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows inside the interquartile fences of the merged table."""
    t = IncidentTables(spark, data_dir)
    with t.cached("merged"):
        return written(t.trimmed, spark, "trimmed")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows that cleaning drops, with the names of their missing columns."""
    return written(quarantine(IncidentTables(spark, data_dir).corrected), spark, "quarantine")


def stage_row_counts(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> DataFrame:
    """Rows at the merged, clean and trimmed stages."""
    t = tables or IncidentTables(spark, data_dir)
    with nullcontext() if tables else t.cached("merged"):
        rows = stage_counts({"merged": t.merged, "clean": t.clean, "trimmed": t.trimmed}).collect()
    return spark.createDataFrame(rows, "stage string, n bigint")


def import_csv_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """The merged table from the two CSV exports, ``legacy_incidents.csv`` and ``current_incidents.csv``.

    Columns are found by their published headers, whatever their order; a
    missing header stops the job.
    """
    return written(IncidentTables(spark, export_dir, "csv").merged, spark, "merged-csv")


DISTRICT_LOSSES = """
SELECT district, count_if(stage = 1) AS n_merged, count_if(stage = 2) AS n_clean, count_if(stage = 3) AS n_trimmed
FROM (SELECT district, 1 AS stage FROM merged UNION ALL SELECT district, 2 FROM clean
      UNION ALL SELECT district, 3 FROM trimmed)
GROUP BY district
"""


def query_published_tables(spark: SparkSession, data_dir: str, query: str = DISTRICT_LOSSES) -> DataFrame:
    """Publish the merged, clean and trimmed tables under these names and answer ``query``.

    The default query shows how many rows each district loses in preparation.
    """
    tables = IncidentTables(spark, data_dir).materialize(new_run_dir(spark, "published"))
    for name in ("merged", "clean", "trimmed"):
        getattr(tables, name).createOrReplaceTempView(name)
    return spark.sql(query)


def tables_for(spark: SparkSession, data_dir: str, tables: IncidentTables | None = None) -> IncidentTables:
    """The shared stages when a caller passes them, else fresh lazy ones."""
    return tables if tables is not None else IncidentTables(spark, data_dir)


# Expected-result SQL (DuckDB dialect) for the stages, over views named after the
# source tables.  Query-specific expected-result SQL appends a final SELECT.
INCIDENT_STAGES_SQL = r"""
WITH legacy AS (
  SELECT pd_id AS record_id, incidnt_num AS incident_id, category, pd_district AS district,
         regexp_replace(x, '^\s+|\s+$', '', 'g') AS xs, regexp_replace(y, '^\s+|\s+$', '', 'g') AS ys,
         date || '-' || time AS dt, resolution AS resolution_text
  FROM legacy_incidents
), legacy_conformed AS (
  SELECT record_id, incident_id, category, district,
         CASE WHEN regexp_full_match(xs, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(xs AS DOUBLE)) THEN TRY_CAST(xs AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(ys, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(ys AS DOUBLE)) THEN TRY_CAST(ys AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}-[0-9]{2}:[0-9]{2}')
              THEN try_strptime(dt, '%m/%d/%Y-%H:%M') END AS occurred_at,
         resolution_text
  FROM legacy
), current_text AS (
  SELECT *, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS xs,
         regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS ys
  FROM current_incidents
), current_conformed AS (
  SELECT row_id AS record_id, incident_number AS incident_id,
         upper(incident_category) AS category, upper(police_district) AS district,
         CASE WHEN regexp_full_match(xs, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(xs AS DOUBLE)) THEN TRY_CAST(xs AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(ys, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(ys AS DOUBLE)) THEN TRY_CAST(ys AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(incident_datetime,
                     '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
               AND TRY_CAST(regexp_extract(incident_datetime, ' ([0-9]{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN try_strptime(incident_datetime, '%Y/%m/%d %I:%M:%S %p') END AS occurred_at,
         CAST(data_loaded_at AS TIMESTAMP) AS loaded_at,
         resolution AS resolution_text, report_datetime AS report_text
  FROM current_text
), current_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn
    FROM current_conformed) WHERE rn = 1
), merged AS (
  SELECT 'legacy' AS feed, record_id, incident_id, category, district, lon, lat, occurred_at FROM legacy_conformed
  UNION ALL
  SELECT 'current' AS feed, record_id, incident_id, category, district, lon, lat, occurred_at FROM current_snapshot
), corrected AS (
  SELECT feed, record_id, incident_id,
         CASE category
           WHEN 'FAMILY OFFENSES' THEN 'FAMILY OFFENSE'
           WHEN 'FORGERY AND COUNTERFEITING' THEN 'FORGERY/COUNTERFEITING'
           WHEN 'HUMAN TRAFFICKING, COMMERCIAL SEX ACTS' THEN 'HUMAN TRAFFICKING (A), COMMERCIAL SEX ACTS'
           WHEN 'LARCENY THEFT' THEN 'LARCENY/THEFT'
           WHEN 'MOTOR VEHICLE THEFT?' THEN 'MOTOR VEHICLE THEFT'
           WHEN 'WARRANT' THEN 'WARRANT'
           WHEN 'WEAPONS OFFENCE' THEN 'WEAPONS OFFENSE'
           ELSE category END AS category,
         district, lon, lat, occurred_at
  FROM merged
), clean AS (
  SELECT * FROM corrected
  WHERE incident_id IS NOT NULL AND category IS NOT NULL AND district IS NOT NULL
    AND lon IS NOT NULL AND lat IS NOT NULL AND occurred_at IS NOT NULL
), quartiles AS (
  SELECT quantile_disc(lon, 0.25) AS lon_q1, quantile_disc(lon, 0.75) AS lon_q3,
         quantile_disc(lat, 0.25) AS lat_q1, quantile_disc(lat, 0.75) AS lat_q3
  FROM merged
), fences AS (
  SELECT lon_q1, lon_q3, lat_q1, lat_q3,
         lon_q1 - 1.5 * (lon_q3 - lon_q1) AS lon_lo, lon_q3 + 1.5 * (lon_q3 - lon_q1) AS lon_hi,
         lat_q1 - 1.5 * (lat_q3 - lat_q1) AS lat_lo, lat_q3 + 1.5 * (lat_q3 - lat_q1) AS lat_hi
  FROM quartiles
), trimmed AS (
  SELECT c.* FROM clean c, fences f
  WHERE c.lon BETWEEN f.lon_lo AND f.lon_hi AND c.lat BETWEEN f.lat_lo AND f.lat_hi
)
"""

MERGED_INCIDENTS_SQL = INCIDENT_STAGES_SQL + "SELECT * FROM merged"
CLEAN_INCIDENTS_SQL = INCIDENT_STAGES_SQL + "SELECT * FROM clean"
TRIMMED_INCIDENTS_SQL = INCIDENT_STAGES_SQL + "SELECT * FROM trimmed"
_CANONICAL = "record_id, incident_id, category, district, lon, lat, occurred_at"
LEGACY_CONFORMED_SQL = INCIDENT_STAGES_SQL + f"SELECT {_CANONICAL} FROM legacy_conformed"
CURRENT_CONFORMED_SQL = INCIDENT_STAGES_SQL + f"SELECT {_CANONICAL}, loaded_at FROM current_conformed"
CURRENT_SNAPSHOT_SQL = INCIDENT_STAGES_SQL + f"SELECT {_CANONICAL}, loaded_at FROM current_snapshot"
LOAD_DATE_REPORT_SQL = INCIDENT_STAGES_SQL + """
, versions AS (
  SELECT record_id, loaded_at, count(*) AS n, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS place
  FROM current_conformed GROUP BY record_id, loaded_at)
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(sum(n) AS BIGINT) AS n_delivered,
       CAST(count_if(place = 1) AS BIGINT) AS n_new, CAST(count_if(place > 1) AS BIGINT) AS n_revised,
       CAST(sum(n - 1) AS BIGINT) AS n_copies
FROM versions GROUP BY ALL
"""
QUARANTINE_SQL = INCIDENT_STAGES_SQL + """
SELECT feed, record_id,
       list_filter([CASE WHEN incident_id IS NULL THEN 'incident_id' END,
                    CASE WHEN category IS NULL THEN 'category' END,
                    CASE WHEN district IS NULL THEN 'district' END,
                    CASE WHEN lon IS NULL THEN 'lon' END,
                    CASE WHEN lat IS NULL THEN 'lat' END,
                    CASE WHEN occurred_at IS NULL THEN 'occurred_at' END], lambda x: x IS NOT NULL) AS missing
FROM corrected
WHERE incident_id IS NULL OR category IS NULL OR district IS NULL
   OR lon IS NULL OR lat IS NULL OR occurred_at IS NULL
"""
STAGE_ROW_COUNTS_SQL = INCIDENT_STAGES_SQL + """
SELECT 'merged' AS stage, CAST(count(*) AS BIGINT) AS n FROM merged
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'trimmed', CAST(count(*) AS BIGINT) FROM trimmed
"""
