"""Streaming jobs run to the end of the available extracts.

Each job streams the current feed's extract files from ``data_dir``
(``current_incidents*.parquet``), keeps its checkpoint and output in a
fresh folder under the session's checkpoint root, and returns the final
result table.  Running the same job again with the same folders resumes
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geometry import DOWNTOWN_RING
from blotter.plans.spatial import ring_sql
from blotter.plans.stages import CURRENT_SNAPSHOT_SQL, INCIDENT_STAGES_SQL, current_feed_snapshot
from blotter.session import new_run_dir
from blotter.sources.extract_store import read_snapshot
from blotter.streaming import first_version_counts as counts
from blotter.streaming.landing import land_current_feed, read_landed
from blotter.streaming.snapshot_stream import stream_snapshot

CURRENT_PATTERN = "current_incidents*.parquet"


def stream_current_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each distinct (record, load) version of the current feed once."""
    run = new_run_dir(spark, "landing")
    land_current_feed(spark, data_dir, f"{run}/landed", f"{run}/checkpoint", CURRENT_PATTERN)
    return read_landed(spark, f"{run}/landed")


def stream_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the newest version of each record as extracts stream in."""
    run = new_run_dir(spark, "snapshot-stream")
    stream_snapshot(spark, data_dir, f"{run}/snapshot", f"{run}/checkpoint", CURRENT_PATTERN)
    return read_snapshot(spark, f"{run}/snapshot")


def stream_hourly_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly counts per district, each record once, late rows dropped."""
    run = new_run_dir(spark, "hourly-district")
    counts.stream_hourly_district_counts(spark, data_dir, f"{run}/out", f"{run}/checkpoint", CURRENT_PATTERN)
    return counts.read_counts(spark, f"{run}/out", ["district", "hour_start"])


def stream_downtown_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily counts of downtown incidents, each record once, late rows dropped."""
    run = new_run_dir(spark, "downtown-daily")
    counts.stream_region_daily_counts(spark, data_dir, f"{run}/out", f"{run}/checkpoint",
                                      pattern=CURRENT_PATTERN)
    return counts.read_counts(spark, f"{run}/out", ["date"])


def stream_incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of incidents at one place, each record once, late rows dropped."""
    run = new_run_dir(spark, "bursts")
    counts.stream_located_incidents(spark, data_dir, f"{run}/versions", f"{run}/checkpoint", CURRENT_PATTERN)
    return counts.update_bursts(spark, f"{run}/versions", f"{run}/bursts")


def apply_feed_extracts_incrementally(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the extracts that the store lacks and write the snapshot.

    The stored load times are the job's progress: a stopped run goes on with the
    versions still missing, in the order in which they were loaded or any other.
    """
    return current_feed_snapshot(spark, data_dir, table_dir)


# Expected-result SQL (DuckDB) for the final result of each stream over all extracts.
LANDED_VERSIONS_SQL = INCIDENT_STAGES_SQL + \
    "SELECT DISTINCT record_id, incident_id, category, district, lon, lat, occurred_at, loaded_at FROM current_conformed"
STREAMED_SNAPSHOT_SQL = CURRENT_SNAPSHOT_SQL
_FIRST_VERSIONS = """
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS rn FROM current_conformed)
  WHERE rn = 1 AND occurred_at IS NOT NULL
    AND epoch_us(loaded_at - occurred_at) <= 30 * 86400000000)
"""
HOURLY_DISTRICT_FIRST_VERSION_COUNTS_SQL = INCIDENT_STAGES_SQL + _FIRST_VERSIONS + """
SELECT district, date_trunc('hour', occurred_at) AS hour_start, CAST(count(*) AS BIGINT) AS n
FROM firsts WHERE district IS NOT NULL GROUP BY ALL
"""
DOWNTOWN_DAILY_FIRST_VERSION_COUNTS_SQL = INCIDENT_STAGES_SQL + _FIRST_VERSIONS + f"""
SELECT CAST(occurred_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS n
FROM firsts WHERE coalesce({ring_sql(DOWNTOWN_RING)}, false) GROUP BY ALL
"""
INCIDENT_BURSTS_SQL = INCIDENT_STAGES_SQL + _FIRST_VERSIONS + """
, located AS (
  SELECT CAST(floor(lon / 0.005) AS BIGINT) AS cell_x, CAST(floor(lat / 0.005) AS BIGINT) AS cell_y, occurred_at, incident_id
  FROM firsts WHERE lon IS NOT NULL AND lat IS NOT NULL
), gaps AS (
  SELECT *, occurred_at - lag(occurred_at) OVER place <= INTERVAL 60 MINUTE AS follows
  FROM located WINDOW place AS (PARTITION BY cell_x, cell_y ORDER BY occurred_at)
), runs AS (
  SELECT *, count_if(follows IS NOT TRUE) OVER (PARTITION BY cell_x, cell_y ORDER BY occurred_at) AS run FROM gaps
)
SELECT cell_x, cell_y, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
       CAST(count(DISTINCT incident_id) AS BIGINT) AS n_incidents
FROM runs GROUP BY cell_x, cell_y, run HAVING count(DISTINCT incident_id) > 1
"""
