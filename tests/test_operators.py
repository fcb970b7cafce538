"""Operators on small tables built here, checked against brute force."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from blotter.operators import reports as R
from blotter.operators import spatial as S
from blotter.operators.cleaning import drop_incomplete, quarantine
from blotter.operators.quantiles import exact_quantiles, iqr_fences, filter_within_fences
from blotter.operators.snapshot import latest_by_key, upsert_latest
from blotter.plans.stages import IncidentTables
from tests.conftest import data_dir


def brute_quantile(values, p):
    vals = sorted(values)
    n = len(vals)
    for v in vals:
        if sum(1 for x in vals if x <= v) >= p * n:
            return v


@pytest.mark.parametrize("values,expected", [(list(range(1, 5)), (1, 3)), (list(range(1, 11)), (3, 8))])
def test_quartiles_examples(spark, values, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_quantiles(df, ["x"], (0.25, 0.75))
    assert (got[0][2], got[1][2]) == expected


def test_quantiles_refine_like_brute_force(spark):
    rnd = random.Random(11)
    values = [round(rnd.gauss(0, 1), 3) for _ in range(3000)] + [0.5] * 1500 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = (0.1, 0.25, 0.5, 0.75, 0.9)
    got = exact_quantiles(df, ["x"], probs, bins=8, finish_rows=50)
    real = [v for v in values if v is not None]
    assert [g[2] for g in got] == [brute_quantile(real, p) for p in probs]


def test_iqr_fence_inclusive(spark):
    for last, kept in [(15.5, True), (15.6, False)]:
        df = spark.createDataFrame([(float(v),) for v in list(range(1, 10)) + [last]], "x double")
        fences = iqr_fences(df, ["x"])
        assert fences["x"][2:] == (-4.5, 15.5)
        assert (filter_within_fences(df, fences).where(F.col("x") == last).count() == 1) == kept


def test_drop_incomplete_and_quarantine(spark):
    df = spark.createDataFrame(
        [("legacy", 1, "a", "X", "D", 1.0, 2.0, datetime(2016, 1, 1)),
         ("legacy", 2, None, "X", "D", float("nan"), 2.0, datetime(2016, 1, 1)),
         ("legacy", 3, "", "X", "D", 1.0, None, None)],
        "feed string, record_id long, incident_id string, category string, district string, "
        "lon double, lat double, occurred_at timestamp_ntz")
    assert [r.record_id for r in drop_incomplete(df).collect()] == [1]
    q = {r.record_id: r.missing for r in quarantine(df.withColumn("lon", F.when(~F.isnan("lon"), F.col("lon"))))
         .collect()}
    assert q == {2: ["incident_id", "lon"], 3: ["lat", "occurred_at"]}


def test_latest_by_key_is_order_free(spark):
    rows = [(1, datetime(2019, 1, d), f"v{d}") for d in (3, 1, 2)] + [(2, datetime(2019, 1, 1), None)] * 2
    df = spark.createDataFrame(rows, "record_id long, loaded_at timestamp_ntz, value string")
    got = {r.record_id: r.value for r in latest_by_key(df).collect()}
    assert got == {1: "v3", 2: None}
    older = spark.createDataFrame([(1, datetime(2018, 1, 1), "old")], df.schema)
    again = upsert_latest(latest_by_key(df), older)
    assert {r.record_id: r.value for r in again.collect()} == got


def test_top_districts_ties(spark):
    rows = [("A",)] * 5 + [("B",)] * 3 + [("C",)] * 3 + [("D",)] * 3
    df = spark.createDataFrame(rows, "district string")
    assert [r.district for r in R.top_districts(df, 3).collect()] == ["A", "B", "C"]


def test_peak_hour_ties_to_smallest(spark):
    rows = [("X", datetime(2016, 1, 1, 18)), ("X", datetime(2016, 1, 2, 6)), ("Y", datetime(2016, 1, 1, 5))]
    df = spark.createDataFrame(rows, "district string, occurred_at timestamp")
    got = {r.district: (r.hour, r.n, r.share) for r in R.peak_hour_per_group(df, "district").collect()}
    assert got == {"X": (6, 1, 0.5), "Y": (5, 1, 1.0)}


def blobs(n_per=200, seed=5):
    # Made-up incident locations for the test: three square clusters.
    rnd = random.Random(seed)
    centers = [(-122.48, 37.765), (-122.42, 37.715), (-122.402, 37.793)]
    return [(c[0] + rnd.uniform(-0.005, 0.005), c[1] + rnd.uniform(-0.005, 0.005), i)
            for i, c in enumerate(centers) for _ in range(n_per)]


def test_area_membership_paths_agree(spark, monkeypatch):
    t = IncidentTables(spark, data_dir("sf0.001"))
    points = t.clean.select("feed", "record_id", "lon", "lat")
    default = S.points_in_areas(points, t.study_areas)
    shuffled = S.points_in_areas(points, t.study_areas, broadcast_bytes=0)
    monkeypatch.setattr(S, "UNROLL_LIMIT", 2)
    looped = S.points_in_areas(points, t.study_areas)
    base = sorted(tuple(r) for r in default.collect())
    assert base and base == sorted(tuple(r) for r in shuffled.collect())
    assert base == sorted(tuple(r) for r in looped.collect())


def test_polygon_index_stays_small_for_areas_of_all_sizes(spark):
    box = lambda x, y, side: [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]
    sides = {0: 0.5, **{i: 0.0001 for i in range(1, 301)}}
    areas = spark.createDataFrame([(i, box(-122.5 + 0.001 * i, 37.5 + 0.001 * i, side)) for i, side in sides.items()],
                                  "area_id long, ring array<struct<lon: double, lat: double>>")
    assert S.area_cells(areas).count() <= 9 * len(sides)
    points = spark.createDataFrame([(-122.5 + 0.001 * i + 0.00005, 37.5 + 0.001 * i + 0.00005) for i in range(1, 301)]
                                   + [(-121.0, 37.6), (None, 37.6)], "lon double, lat double")
    found = [r.area_id for r in S.points_in_areas(points, areas).collect()]
    assert sorted(found) == [0] * 300 + list(range(1, 301))
    assert S.points_in_areas(points, areas.limit(0)).count() == 0
