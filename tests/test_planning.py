"""Forecasts, surges and near repeats on small rows and against expected-result SQL."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from itertools import product

from blotter.operators import incidents
from blotter.plans import hotspots
from tests.conftest import data_dir


def _rows_shuffled(node) -> int:
    """Rows that the finished plan ``node`` wrote to shuffles."""
    name = node.getClass().getSimpleName()
    if name.endswith("QueryStageExec"):
        return _rows_shuffled(node.plan())
    if name == "AdaptiveSparkPlanExec":
        return _rows_shuffled(node.executedPlan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(_rows_shuffled(node.children().apply(i)) for i in range(node.children().size()))


def test_cube_counts_short_and_long_incidents_alike(spark, monkeypatch):
    # Incident i has i + 1 rows, some of them in one cell.
    rows = [("f", str(i), ("A", "B")[k % 2], f"C{k % 5}", datetime(2020 + k % 2, 1, 1, k % 3)) for i in range(9) for k in range(i + 1)]
    clean = spark.createDataFrame(rows, "feed string, incident_id string, district string, category string, occurred_at timestamp_ntz")
    n, held = defaultdict(int), defaultdict(set)
    for _, incident, district, category, at in rows:
        for keep in product((True, False), repeat=4):
            key = tuple(v if k else None for v, k in zip((at.year, district, category, at.hour), keep))
            n[key] += 1
            held[key].add(incident)
    for listed in (incidents.LISTED_CELLS, 3, 0):
        monkeypatch.setattr(incidents, "LISTED_CELLS", listed)
        got = {(r.year, r.district, r.category, r.hour): (r.n, r.n_incidents) for r in incidents.count_cube(clean).collect()}
        assert got == {k: (n[k], len(held[k])) for k in n}


def test_hotspot_reports_read_the_merged_table_and_not_the_feeds(spark):
    for job in (hotspots.hotspot_category_mix, hotspots.assign_hotspot_clusters):
        files = job(spark, data_dir("sf0.001")).inputFiles()
        assert files and not [f for f in files if "_incidents.parquet" in f]
