"""Edge cases of the column functions: parsing, labels, percentages, polygons."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions.geometry import DOWNTOWN_RING, ring_column_contains, ring_contains
from blotter.functions.labels import correct_labels, percent_label, rounded_percent
from blotter.functions.parsing import (
    finite_double,
    join_date_time,
    parse_clock12_timestamp,
    parse_clock24_timestamp,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_finite_double(spark):
    values = ["abc", " 1.5 ", "NaN", "Infinity", "-122.41.5", "1e999", "\t-122.4\n", "1.5d", None, ".5", "7."]
    got = [r[0] for r in one_col(spark, values).select(finite_double(F.col("v"))).collect()]
    assert got == [None, 1.5, None, None, None, None, -122.4, None, None, 0.5, 7.0]


def test_clock24(spark):
    values = ["junk", "02/30/2016-10:00", "1/5/2015-9:05", "12/15/2015-10:30:45", "12/15/2015-24:00",
              "03/08/2015-02:30", "12/15/2015-18:05", None]
    got = [r[0] for r in one_col(spark, values).select(parse_clock24_timestamp(F.col("v"))).collect()]
    assert got == [None, None, None, None, None, datetime(2015, 3, 8, 2, 30), datetime(2015, 12, 15, 18, 5), None]


def test_clock24_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_col(spark, ["03/08/2015-02:30"]).select(parse_clock24_timestamp(F.col("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2015, 3, 8, 2, 30)


def test_join_date_time_null(spark):
    df = spark.createDataFrame([("01/02/2015", None), ("01/02/2015", "10:00")], "d string, t string")
    got = [r[0] for r in df.select(join_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [None, "01/02/2015-10:00"]


def test_clock12(spark):
    base = "2018/12/15 "
    values = [base + t for t in ["12:05:00 AM", "12:05:00 PM", "1:05:00 PM", "01:05:00 PM", "13:05:00 PM",
                                 "00:05:00 AM", "1:05:00", "1:05:60 PM"]] + ["2018/02/30 1:00:00 AM", None]
    got = [r[0] for r in one_col(spark, values).select(parse_clock12_timestamp(F.col("v"))).collect()]
    assert got == [datetime(2018, 12, 15, 0, 5), datetime(2018, 12, 15, 12, 5), datetime(2018, 12, 15, 13, 5),
                   datetime(2018, 12, 15, 13, 5), None, None, None, None, None, None]


def test_label_mapping_not_chained(spark):
    mapping = {"A": "B", "B": "C"}
    got = [r[0] for r in one_col(spark, ["A", "B", "AB", "a", None, "A "])
           .select(correct_labels(F.col("v"), mapping)).collect()]
    assert got == ["B", "C", "AB", "a", None, "A "]


@pytest.mark.parametrize("part,total,label", [(1, 32, "3.12 %"), (1, 8, "12.5 %"), (1, 1, "100.0 %")])
def test_percent_label(spark, part, total, label):
    df = spark.createDataFrame([(part, total)], "p long, t long")
    pct = rounded_percent(F.col("p"), F.col("t"))
    assert df.select(percent_label(pct)).first()[0] == label


SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]


def test_square_containment(spark):
    pts = spark.createDataFrame([(2.0, 2.0), (5.0, 2.0), (0.0, 2.0), (4.0, 4.0), (None, 1.0), (2.0, 4.0)],
                                "lon double, lat double")
    got = [r[0] for r in pts.select(ring_contains(F.col("lon"), F.col("lat"), SQUARE)).collect()]
    assert got == [True, False, False, False, None, False]


def test_downtown_notch_and_axes(spark):
    pts = spark.createDataFrame([(-122.402, 37.794), (37.794, -122.402), (-122.3965, 37.7958)],
                                "lon double, lat double")
    got = [r[0] for r in pts.select(ring_contains(F.col("lon"), F.col("lat"), DOWNTOWN_RING)).collect()]
    assert got == [True, False, False]


def test_ring_direction_and_start_do_not_matter(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.uniform(-122.41, -122.39), rnd.uniform(37.78, 37.80)) for _ in range(400)]
    pts = spark.createDataFrame(rows, "lon double, lat double")
    ring = list(DOWNTOWN_RING)
    variants = [ring, ring[::-1], ring[3:] + ring[:3], ring + [ring[0]]]
    results = [[r[0] for r in pts.select(ring_contains(F.col("lon"), F.col("lat"), v)).collect()] for v in variants]
    assert all(r == results[0] for r in results)
    assert any(results[0]) and not all(results[0])


def test_ring_column_matches_fixed_ring(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.uniform(-122.41, -122.39), rnd.uniform(37.78, 37.80)) for _ in range(300)] + [(-122.404677, 37.786599)]
    ring = [{"lon": x, "lat": y} for x, y in DOWNTOWN_RING]
    df = spark.createDataFrame([(x, y, ring) for x, y in rows],
                               "lon double, lat double, ring array<struct<lon: double, lat: double>>")
    got = df.select(ring_column_contains(F.col("lon"), F.col("lat"), F.col("ring")).alias("a"),
                    ring_contains(F.col("lon"), F.col("lat"), DOWNTOWN_RING).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)


def test_degenerate_ring_contains_nothing(spark):
    line = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}, {"lon": 2.0, "lat": 2.0}]
    df = spark.createDataFrame([(0.5, 0.5, line), (0.5, 0.2, line), (0.5, 0.2, None)],
                               "lon double, lat double, ring array<struct<lon: double, lat: double>>")
    got = [r[0] for r in df.select(ring_column_contains(F.col("lon"), F.col("lat"), F.col("ring"))).collect()]
    assert got == [False, False, False]


def test_ring_area(spark):
    from blotter.functions.geometry import closed_ring_column, ring_area
    square = [{"lon": x, "lat": y} for x, y in SQUARE]
    line = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}, {"lon": 2.0, "lat": 2.0}]
    rings = [(square,), (square[::-1],), (square + [square[0]],), (line,), (None,)]
    df = spark.createDataFrame(rings, "ring array<struct<lon: double, lat: double>>")
    got = [r[0] for r in df.select(ring_area(closed_ring_column(F.col("ring")))).collect()]
    assert got == [16.0, 16.0, 16.0, 0.0, 0.0]
