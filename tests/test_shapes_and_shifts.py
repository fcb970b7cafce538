"""Dense hotspots, nearest areas, level shifts and bursts against brute force."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations
from math import log

import numpy as np
import pytest
from blotter.operators.bursts import incident_bursts
from blotter.plans import hotspots
from blotter.plans.stages import IncidentTables
from tests.conftest import data_dir


def brute_hotspots(points: np.ndarray, radius: float, one_in: int) -> list[int | None]:
    """Each point's hotspot from all pairwise distances."""
    dx, dy = (points[:, None, i] - points[None, :, i] for i in (0, 1))
    squared = dx * dx + dy * dy
    close = squared <= radius * radius
    dense = np.flatnonzero(close.sum(1) * one_in >= len(points))
    number: dict[int, int] = {}
    for start in sorted(dense, key=lambda i: tuple(points[i])):
        if start in number:
            continue
        label, front = len(set(number.values())) + 1, [start]
        while front:
            i = front.pop()
            if i not in number:
                number[i] = label
                front += [j for j in dense if close[i, j] and j not in number]
    return [number.get(i) or min(((squared[i, j], number[j]) for j in dense if close[i, j]), default=(0, None))[1]
            for i in range(len(points))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dense_hotspots_of_all_trimmed_rows(spark, folder):
    rows = sorted(IncidentTables(spark, data_dir(folder)).trimmed.select("feed", "record_id", "lon", "lat").collect())
    expected = brute_hotspots(np.array([r[2:] for r in rows]), 0.002, 200)
    got = sorted(hotspots.dense_hotspots(spark, data_dir(folder)).collect(), key=lambda r: r[:2])
    assert [tuple(r) for r in got] == [(r.feed, r.record_id, n) for r, n in zip(rows, expected)]


def brute_cuts(x: list[int]) -> list[int]:
    price = 3 * log(len(x)) * sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (len(x) - 1))
    answers = []
    for k in range(len(x) // 3):
        for cuts in combinations(range(3, len(x) - 2), k):
            runs = [x[a:b] for a, b in zip([0, *cuts], [*cuts, len(x)])]
            if min(map(len, runs)) >= 3:
                answers.append((sum(float(np.var(r)) * len(r) for r in runs) + k * price, k, list(cuts)))
    least = min(a[0] for a in answers)
    return min(a[1:] for a in answers if a[0] <= least * (1 + 1e-9) + 1e-9)[1]


def test_bursts_join_over_hours(spark):
    at = lambda minutes: datetime(2018, 1, 1, 23) + timedelta(minutes=minutes)
    rows = [(1, 1, at(m), i) for m, i in ((0, "a"), (59, "a"), (119, "b"), (180, "c"), (240, "c"), (241, None))]
    rows += [(1, 2, at(0), "d"), (1, 2, at(61), "e")]
    df = spark.createDataFrame(rows, "cell_x bigint, cell_y bigint, occurred_at timestamp_ntz, incident_id string")
    assert [tuple(r) for r in incident_bursts(df).collect()] == [(1, 1, at(0), at(119), 2)]
