"""Property tests: containment against a winding-number brute force, label
correction idempotence, and counts that add up."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.geometry import ring_contains
from blotter.functions.labels import CATEGORY_CORRECTIONS, correct_labels
from blotter.operators import reports as R

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def star_polygon(radii: list[int], cx: int = 50, cy: int = 50) -> list[tuple[float, float]]:
    """A simple (star-shaped) polygon with integer vertices around a centre."""
    n = len(radii)
    pts = []
    for i, r in enumerate(radii):
        a = 2 * math.pi * i / n
        pts.append((float(cx + round(r * math.cos(a))), float(cy + round(r * math.sin(a)))))
    return pts


def winding(px: float, py: float, ring: list[tuple[float, float]]) -> int | None:
    """Winding number, or None when the point lies on the boundary."""
    w = 0
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return None
        if y1 <= py < y2 and cross > 0:
            w += 1
        elif y2 <= py < y1 and cross < 0:
            w -= 1
    return w


@SETTINGS
@given(radii=st.lists(st.integers(5, 40), min_size=3, max_size=9),
       points=st.lists(st.tuples(st.integers(0, 100), st.integers(0, 100)), min_size=1, max_size=40))
def test_containment_matches_winding_number(spark, radii, points):
    ring = star_polygon(radii)
    if len(set(ring)) < 3:
        return
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "lon double, lat double")
    got = [r[0] for r in df.select(ring_contains(F.col("lon"), F.col("lat"), ring)).collect()]
    for (x, y), inside in zip(points, got):
        w = winding(float(x), float(y), ring)
        assert inside == (w is not None and w != 0)


LABELS = list(CATEGORY_CORRECTIONS) + list(CATEGORY_CORRECTIONS.values()) + ["ASSAULT", "LARCENY THEFT ", None]


@SETTINGS
@given(labels=st.lists(st.sampled_from(LABELS), min_size=1, max_size=30))
def test_label_correction_is_idempotent(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "category string")
    once = df.select(correct_labels(F.col("category")).alias("category"))
    twice = once.select(correct_labels(F.col("category")).alias("category"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 23)), min_size=1, max_size=60))
def test_grouped_counts_add_up(spark, rows):
    df = spark.createDataFrame([(c, f"2016-01-01 {h:02d}:00:00", str(i)) for i, (c, h) in enumerate(rows)],
                               "category string, ts string, incident_id string") \
        .withColumn("occurred_at", F.to_timestamp("ts"))
    assert R.count_by_category(df).agg(F.sum("n")).first()[0] == len(rows)
    assert R.count_by_hour(df).agg(F.sum("n")).first()[0] == len(rows)
    cells = R.counts(df, "category", F.hour("occurred_at").alias("hour"))
    pivot = R.pivot_hour_category(cells, {"A": "a", "B": "b", "C": "c"})
    total = pivot.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in ("a", "b", "c")).alias("t")) \
        .agg(F.sum("t")).first()[0]
    assert total == len(rows)
