"""The refresh job: ingest, merge, clean, trim, every report and clustering.

Stages are written once and read back (cutting lineage), so every report
reads the compact written tables instead of re-parsing the feeds.  So are the
tables that several reports share, and the hotspot model is fitted once for
all hotspot reports.  Each result is
written as Parquet under the run folder; the returned table lists them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.operators.cleaning import quarantine
from blotter.plans import feed_history, hotspots, planning, profiles, reports, spatial
from blotter.plans.stages import IncidentTables, stage_row_counts
from blotter.session import new_run_dir

Job = Callable[..., DataFrame]

# Every batch report, in the order the refresh writes them.
REPORT_JOBS: tuple[Job, ...] = (
    stage_row_counts,
    profiles.null_counts, profiles.raw_category_counts, profiles.corrected_category_counts,
    profiles.raw_district_counts, profiles.missing_lon_by_category, profiles.missing_vs_overall_mix,
    profiles.coordinate_quartiles, profiles.approx_coordinate_quartiles, profiles.coordinate_iqr_fences,
    profiles.label_correction_counts, profiles.repeated_incident_numbers,
    reports.count_by_category, reports.count_by_district, reports.count_by_month, reports.count_by_day,
    reports.count_by_hour, reports.count_by_weekday, reports.count_by_hour_on_probe_dates,
    reports.top_districts, reports.category_hour_in_listed_districts, reports.top_district_drilldown,
    reports.mean_cell_count_by_hour, reports.mean_cell_count_by_category, reports.pivot_year_month,
    reports.pivot_hour_category, reports.category_share, reports.first_drilldown_rows,
    reports.month_over_year_change, reports.peak_hour_per_district, reports.busiest_points,
    reports.distinct_incidents_by_category, reports.count_by_year_category,
    reports.approx_distinct_incidents_by_district, reports.approx_busiest_categories_by_month,
    feed_history.duplicate_deliveries, feed_history.record_revision_history,
    feed_history.report_delay_by_category, feed_history.late_arrivals_by_load_month,
    feed_history.approx_report_delay_quantiles, feed_history.resolution_rate_by_category,
    feed_history.resolution_mix_by_district, reports.count_by_weekday_hour,
    reports.busiest_location_share_by_month, reports.category_trend_by_district,
    feed_history.nowcast_monthly_counts, planning.build_incident_table, planning.build_olap_cube,
    planning.recover_missing_locations, planning.daily_spike_alerts, planning.forecast_district_days,
    planning.near_repeat_burglaries, planning.place_patrol_posts, planning.co_occurring_offences,
    profiles.unmatched_category_labels, profiles.missing_mix_chi_square, spatial.significant_grid_cells,
    spatial.tag_downtown, spatial.downtown_incidents, spatial.sunday_downtown_incidents,
    spatial.sunday_downtown_counts, spatial.downtown_flag_counts, spatial.incidents_per_study_area,
    spatial.study_area_top_categories, spatial.study_area_monthly_counts, spatial.density_grid,
    spatial.hottest_grid_cells, spatial.study_area_density_ranking,
    hotspots.location_features, hotspots.scaled_location_features, hotspots.sample_incidents,
    hotspots.hotspot_clusters, hotspots.assign_hotspot_clusters, hotspots.hotspot_cost,
    hotspots.kmeans_elbow, hotspots.kmeans_elbow_scaled, hotspots.hotspot_silhouette,
    hotspots.rank_hotspots, hotspots.cluster_density_grid, hotspots.hotspot_hourly_profile,
    hotspots.hotspot_category_mix, hotspots.hotspot_drift_by_year, hotspots.dense_hotspots,
    spatial.nearest_study_area, planning.monthly_level_shifts,
)

# These take longest, in many steps that leave executors idle, so they start before the others.
LONG_JOBS: tuple[Job, ...] = (hotspots.dense_hotspots, spatial.nearest_study_area, planning.build_olap_cube)


def _write_job(job: Job, spark: SparkSession, data_dir: str, tables: IncidentTables, output_dir: str) -> str:
    path = f"{output_dir}/{job.__name__}"
    job(spark, data_dir, tables).write.mode("errorifexists").parquet(path)
    return path


SUMMARY_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def run_refresh(spark: SparkSession, data_dir: str, output_dir: str,
                jobs: tuple[Job, ...] = REPORT_JOBS, parallel_jobs: int = 4) -> DataFrame:
    """Run the whole pipeline over ``data_dir``, writing every result under ``output_dir``.

    After the stages are written, the reports (independent Spark jobs over
    the written stages) are submitted from ``parallel_jobs`` threads so
    small jobs overlap instead of leaving executors idle.
    """
    t = IncidentTables(spark, data_dir)
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame) -> None:
        path = f"{output_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path))

    save("legacy_conformed", t.legacy)
    t.__dict__["legacy"] = spark.read.parquet(f"{output_dir}/legacy_conformed")
    t.keep_deliveries(f"{output_dir}/stages")
    save("current_snapshot", t.snapshot)
    t.__dict__["snapshot"] = spark.read.parquet(f"{output_dir}/current_snapshot")
    t.materialize(f"{output_dir}/stages")
    written += [(name, f"{output_dir}/stages/{name}") for name in ("merged", "clean", "trimmed")]
    save("quarantine", quarantine(t.corrected))
    t.keep_shared(f"{output_dir}/stages")
    t.persist_trimmed()
    try:
        hotspots.hotspot_centers(t)
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            futures = {job: pool.submit(_write_job, job, spark, data_dir, t, output_dir)
                       for job in sorted(jobs, key=lambda job: job not in LONG_JOBS)}
            written += [(job.__name__, futures[job].result()) for job in jobs]
    finally:
        t.trimmed.unpersist()
    rows = [(i + 1, name, path, spark.read.parquet(path).count()) for i, (name, path) in enumerate(written)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def refresh_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every stage and report into a new folder under the checkpoint root."""
    return run_refresh(spark, data_dir, new_run_dir(spark, "refresh"))
