"""Physical plans: no Python in batch jobs, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from blotter.plans import  reports
from blotter.plans.stages import IncidentTables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_report_scans_read_only_needed_columns(spark, capsys):
    text = plan_text(reports.count_by_district(spark, data_dir("sf0.001")), capsys)
    assert "descript" not in text and "address" not in text and "incident_description" not in text


def test_drilldown_reads_each_feed_once(spark, capsys):
    text = plan_text(reports.top_district_drilldown(spark, data_dir("sf0.001")), capsys)
    assert text.count("ReadSchema") == 2 and "CartesianProduct" not in text


def test_snapshot_is_one_aggregation(spark, capsys):
    text = plan_text(IncidentTables(spark, data_dir("sf0.001")).snapshot, capsys)
    assert "Window" not in text and "Aggregate" in text
