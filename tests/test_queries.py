"""Laws of the queries whose exact output SQL cannot state, on the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from blotter.operators.spatial import density_grid
from blotter.plans import hotspots, reports
from blotter.plans.stages import IncidentTables, stage_row_counts
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    return IncidentTables(spark, data_dir(request.param))


def test_assignment_cost_and_rank_agree(spark, tables):
    assigned = hotspots.assign_hotspot_clusters(spark, tables.data_dir, tables)
    cost = hotspots.hotspot_cost(spark, tables.data_dir, tables).first()
    centers = [(c.lon, c.lat) for c in cost.centers]
    sq = (F.col("lon") - F.col("center_lon")) ** 2 + (F.col("lat") - F.col("center_lat")) ** 2
    total = assigned.agg(F.sum(sq)).first()[0]
    assert cost.cost == pytest.approx(total, rel=1e-9)
    assert cost.rmse == pytest.approx((total / cost.n) ** 0.5, rel=1e-9)
    assert {(r.center_lon, r.center_lat) for r in assigned.select("center_lon", "center_lat").distinct().collect()} \
        <= set(centers)
    ranked = hotspots.rank_hotspots(spark, tables.data_dir, tables).collect()
    assert [r.rank for r in ranked] == [1, 2, 3]
    assert [r.n for r in ranked] == sorted((r.n for r in ranked), reverse=True)
    assert sum(r.share for r in ranked) == pytest.approx(1.0)


def test_cluster_grid_sums_to_trimmed_grid(spark, tables):
    by_cluster = hotspots.cluster_density_grid(spark, tables.data_dir, tables)
    summed = by_cluster.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("n"))
    plain = density_grid(tables.trimmed)
    assert summed.exceptAll(plain).count() == 0 and plain.exceptAll(summed).count() == 0


def test_elbow_rows(spark, tables):
    rows = hotspots.kmeans_elbow(spark, tables.data_dir, tables).collect()
    sample = hotspots.sample_incidents(spark, tables.data_dir, tables).count()
    assert [r.k for r in rows] == list(range(2, 10))
    for r in rows:
        assert r.n_sample == sample and len(r.centers) == r.k and r.cost >= 0


def test_sample_size_bound(spark, tables):
    n = tables.trimmed.count()
    m = hotspots.sample_incidents(spark, tables.data_dir, tables).count()
    assert abs(m - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_approx_distinct_within_bounds(spark, tables):
    exact = {r.category: r for r in reports.distinct_incidents_by_category(spark, tables.data_dir, tables).collect()}
    assert exact
    approx = reports.approx_distinct_incidents_by_district(spark, tables.data_dir, tables).collect()
    truth = {r.district: r.n for r in tables.clean.groupBy("district")
             .agg(F.count_distinct("feed", "incident_id").alias("n")).collect()}
    for r in approx:
        assert abs(r.n_incidents - truth[r.district]) <= 0.05 * truth[r.district]
        assert r.n_incidents <= r.n_rows


def test_heavy_categories_within_bounds(spark, tables):
    got = {(r.year, r.month, r.category) for r in
           reports.approx_busiest_categories_by_month(spark, tables.data_dir, tables).collect()}
    monthly = (tables.clean.groupBy(F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"),
                                    "category").count()
               .withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("year", "month"))))
    for r in monthly.collect():
        key = (r.year, r.month, r.category)
        if r.share >= 0.06:
            assert key in got
        if r.share < 0.04:
            assert key not in got


def test_counts_sum_to_clean_rows(spark, tables):
    n = tables.clean.count()
    for fn in (reports.count_by_category, reports.count_by_district, reports.count_by_hour):
        assert fn(spark, tables.data_dir, tables).agg(F.sum("n")).first()[0] == n
    stages = {r.stage: r.n for r in stage_row_counts(spark, tables.data_dir).collect()}
    assert stages["merged"] >= stages["clean"] >= stages["trimmed"]


def test_refresh_writes_every_result(spark, tmp_path):
    from blotter.plans.refresh import REPORT_JOBS, run_refresh
    out = str(tmp_path / "refresh")
    summary = {r.name: r for r in run_refresh(spark, data_dir("sf0.001"), out).collect()}
    for name in ("merged", "clean", "trimmed", "quarantine", "legacy_conformed", "current_snapshot"):
        assert name in summary
    assert all(job.__name__ in summary for job in REPORT_JOBS)
    written = spark.read.parquet(summary["count_by_category"].path)
    direct = reports.count_by_category(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, direct.collect()))


def test_hotspot_drift_by_year_laws(spark, tables):
    rows = hotspots.hotspot_drift_by_year(spark, tables.data_dir, tables).collect()
    per_year: dict = {}
    for r in rows:
        per_year.setdefault(r.year, []).append(r)
    totals = {r.year: r.n for r in tables.trimmed.groupBy(F.year("occurred_at").alias("year"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(per_year) == set(totals)
    for year, clusters in per_year.items():
        assert [c.cluster for c in clusters] == [0, 1, 2]
        centers = [(c.center_lon, c.center_lat) for c in clusters]
        assert centers == sorted(centers)
        assert sum(c.n for c in clusters) == totals[year]


def test_published_tables_answer_any_query(spark):
    from blotter.plans.stages import IncidentTables, query_published_tables
    rows = query_published_tables(spark, data_dir("sf0.001")).collect()
    t = IncidentTables(spark, data_dir("sf0.001"))
    assert all(r.n_merged >= r.n_clean >= r.n_trimmed for r in rows)
    assert [sum(r[c] for r in rows) for c in ("n_merged", "n_clean", "n_trimmed")] == [
        t.merged.count(), t.clean.count(), t.trimmed.count()]
    assert query_published_tables(spark, data_dir("sf0.001"), "select count(*) n from Clean").columns == ["n"]
