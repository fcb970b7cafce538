"""Streaming and incremental jobs: batch boundaries, restarts and replays.

The extract files are cut from the current feed of the smallest data set,
one file per group of loads, so the streams see several micro-batches.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.operators.conform import conform_current_feed
from blotter.plans import streams
from blotter.plans.stages import IncidentTables
from blotter.sources.feeds import MissingColumnsError, read_current_feed, read_legacy_feed, scan_csv
from blotter.sources.extract_store import append_new_versions, read_extracts, read_snapshot, replace_load_dates
from blotter.streaming import first_version_counts as counts
from blotter.streaming.landing import land_current_feed, read_landed
from blotter.streaming.snapshot_stream import stream_snapshot
from tests.conftest import data_dir, diff_rows, duck_for, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def extracts(spark):
    """Extract files in load order, four groups of loads per file."""
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "current_incidents.parquet"))
    loads = [r[0] for r in raw.select("data_loaded_at").distinct().orderBy("data_loaded_at").collect()]
    folder = tempfile.mkdtemp(prefix="extracts-")
    step = max(1, len(loads) // 4)
    for i in range(0, len(loads), step):
        part = raw.where(F.col("data_loaded_at").between(loads[i], loads[min(i + step, len(loads)) - 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch{i:05d}"))
    flat = tempfile.mkdtemp(prefix="extract-files-")
    for sub in sorted(os.listdir(folder)):
        for name in os.listdir(os.path.join(folder, sub)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, sub, name), os.path.join(flat, f"{sub}.parquet"))
    return flat


@pytest.fixture(scope="module")
def expected_snapshot(spark):
    return IncidentTables(spark, data_dir("sf0.001")).snapshot.collect()


def same_rows(a, b):
    missing, extra = diff_rows([tuple(r) for r in a], [tuple(r) for r in b])
    return not missing and not extra


def test_landing_survives_restart(spark, extracts):
    run = tempfile.mkdtemp(prefix="landing-")
    land_current_feed(spark, extracts, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1)
    first = read_landed(spark, f"{run}/out").count()
    land_current_feed(spark, extracts, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1)
    landed = read_landed(spark, f"{run}/out")
    assert landed.count() == first
    truth = IncidentTables(spark, data_dir("sf0.001")).current.distinct()
    assert same_rows(landed.collect(), truth.collect())


def test_snapshot_stream_matches_batch(spark, extracts, expected_snapshot):
    run = tempfile.mkdtemp(prefix="snapstream-")
    stream_snapshot(spark, extracts, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    stream_snapshot(spark, extracts, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=2)
    assert same_rows(read_snapshot(spark, f"{run}/table").collect(), expected_snapshot)


def test_extracts_are_applied_once(spark, expected_snapshot):
    rows = IncidentTables(spark, data_dir("sf0.001")).current
    store = tempfile.mkdtemp(prefix="incremental-") + "/extracts"
    load_times = [r[0] for r in rows.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    stopped = F.col("loaded_at") <= F.lit(load_times[len(load_times) // 3])
    append_new_versions(rows.where(stopped), store)
    # A write that stopped half-way through the next extracts.
    append_new_versions(rows.where(~stopped & (F.col("record_id") % 3 == 0)), store)
    for _ in range(2):
        append_new_versions(rows, store)
        assert same_rows(read_snapshot(spark, store).collect(), expected_snapshot)
        n_stored = read_extracts(spark, store).select("record_id", "loaded_at").distinct().count()
        assert n_stored == rows.select("record_id", "loaded_at").distinct().count()


def test_a_load_date_replaces_only_its_own_rows(spark):
    rows = IncidentTables(spark, data_dir("sf0.001")).current
    day = F.to_date("loaded_at")
    first, second = [r[0] for r in rows.groupBy(day.alias("d")).count().where("count > 2").orderBy("d").limit(2).collect()]
    store = tempfile.mkdtemp(prefix="load-dates-") + "/extracts"
    replace_load_dates(rows.where(day == second), store)
    replace_load_dates(rows.where(day == first), store)
    fewer = rows.where(day == first).limit(1).collect()
    for _ in range(2):
        replace_load_dates(spark.createDataFrame(fewer, rows.schema), store)
        kept = read_extracts(spark, store).drop("load_period").collect()
        assert same_rows(kept, fewer + rows.where(day == second).collect())


def test_hourly_counts_independent_of_batches(spark, extracts):
    from blotter.plans.streams import HOURLY_DISTRICT_FIRST_VERSION_COUNTS_SQL
    names, expected = rows_of_duck(duck_for(data_dir("sf0.001")), HOURLY_DISTRICT_FIRST_VERSION_COUNTS_SQL)
    for per_trigger in (1, 3):
        run = tempfile.mkdtemp(prefix="hourly-")
        counts.stream_hourly_district_counts(spark, extracts, f"{run}/out", f"{run}/ckpt",
                                             max_files_per_trigger=per_trigger)
        counts.stream_hourly_district_counts(spark, extracts, f"{run}/out", f"{run}/ckpt")
        got = counts.read_counts(spark, f"{run}/out", ["district", "hour_start"])
        assert got.columns == names
        missing, extra = diff_rows(expected, rows_of_spark(got))
        assert not missing and not extra


def test_missing_required_column_fails(spark):
    path = tempfile.mkdtemp(prefix="feed-") + "/legacy"
    legacy = spark.read.parquet(os.path.join(data_dir("sf0.001"), "legacy_incidents.parquet")).drop("x")
    legacy.write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_legacy_feed(spark, path)


def test_csv_round_trip(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "current_incidents.parquet"))
    path = tempfile.mkdtemp(prefix="csv-") + "/current"
    as_text = src.select(*[F.col(c).cast("string").alias(c) for c in src.columns])
    as_text.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_current_feed(spark, path, fmt="csv")
    assert same_rows(back.collect(), read_current_feed(spark, os.path.join(
        data_dir("sf0.001"), "current_incidents.parquet")).collect())


def test_csv_quoting_and_empty_fields(spark):
    path = tempfile.mkdtemp(prefix="csvq-") + "/f.csv"
    # A made-up three-column file: a quoted delimiter, an empty and a quoted empty field.
    with open(path, "w") as fh:
        fh.write('a,b,c\n"x, y",,""\n')
    row = scan_csv(spark, path).first()
    assert (row.a, row.b, row.c) == ("x, y", None, None)


@pytest.fixture(scope="module")
def shuffled(extracts):
    """The same extracts, delivered newest first."""
    folder = tempfile.mkdtemp(prefix="late-extracts-")
    for i, name in enumerate(sorted(os.listdir(extracts), reverse=True)):
        path = os.path.join(folder, f"part{i}.parquet")
        with open(os.path.join(extracts, name), "rb") as src, open(path, "wb") as out:
            out.write(src.read())
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def test_arrival_order_changes_nothing(spark, shuffled, expected_snapshot):
    from blotter.plans.streams import HOURLY_DISTRICT_FIRST_VERSION_COUNTS_SQL
    run = tempfile.mkdtemp(prefix="late-")
    land_current_feed(spark, shuffled, f"{run}/landed", f"{run}/c1", max_files_per_trigger=1)
    truth = IncidentTables(spark, data_dir("sf0.001")).current.distinct()
    assert same_rows(read_landed(spark, f"{run}/landed").collect(), truth.collect())
    counts.stream_hourly_district_counts(spark, shuffled, f"{run}/hours", f"{run}/c2", max_files_per_trigger=1)
    _, expected = rows_of_duck(duck_for(data_dir("sf0.001")), HOURLY_DISTRICT_FIRST_VERSION_COUNTS_SQL)
    missing, extra = diff_rows(expected, rows_of_spark(counts.read_counts(spark, f"{run}/hours", ["district", "hour_start"])))
    assert not missing and not extra
    stream_snapshot(spark, shuffled, f"{run}/snapshot", f"{run}/c3", "part0*.parquet")
    stream_snapshot(spark, shuffled, f"{run}/snapshot", f"{run}/another", "part[1-9].parquet")
    assert same_rows(read_snapshot(spark, f"{run}/snapshot").collect(), expected_snapshot)


def test_late_extract_is_applied(spark, expected_snapshot):
    raw = IncidentTables(spark, data_dir("sf0.001")).current_source
    late = F.col("data_loaded_at") < F.lit("2018-09-01").cast("timestamp_ntz")
    store = tempfile.mkdtemp(prefix="late-extract-") + "/extracts"
    append_new_versions(conform_current_feed(raw.where(~late)), store)
    append_new_versions(conform_current_feed(raw), store)
    assert same_rows(read_snapshot(spark, store).collect(), expected_snapshot)


def test_stream_reads_a_folder_of_part_files(spark, extracts, expected_snapshot):
    run = tempfile.mkdtemp(prefix="parts-")
    spark.read.parquet(extracts).repartition(3).write.parquet(f"{run}/in/current_incidents.parquet")
    stream_snapshot(spark, f"{run}/in", f"{run}/table", f"{run}/ckpt", "current_incidents*.parquet")
    assert same_rows(read_snapshot(spark, f"{run}/table").collect(), expected_snapshot)


def test_mean_of_very_large_cells(spark):
    from blotter.operators.reports import mean_cell_count
    cells = spark.createDataFrame([("a", 4_000_000_000), ("a", 4_000_000_000)], "hour string, n long")
    assert mean_cell_count(cells, "hour").first()["mean"] == 4e9


def test_bursts_survive_restart(spark, extracts):
    run = tempfile.mkdtemp(prefix="bursts-")
    # The smallest data set has bursts only in places a degree wide.
    counts.stream_located_incidents(spark, extracts, f"{run}/versions", f"{run}/ckpt", max_files_per_trigger=2, cell_size=1.0)
    first = counts.update_bursts(spark, f"{run}/versions", f"{run}/bursts").collect()
    counts.stream_located_incidents(spark, extracts, f"{run}/versions", f"{run}/ckpt", max_files_per_trigger=1, cell_size=1.0)
    again = counts.update_bursts(spark, f"{run}/versions", f"{run}/bursts").collect()
    _, expected = rows_of_duck(duck_for(data_dir("sf0.001")), streams.INCIDENT_BURSTS_SQL.replace("0.005", "1.0"))
    assert expected and same_rows(first, expected) and same_rows(again, expected)
