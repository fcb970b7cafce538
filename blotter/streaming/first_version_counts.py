"""Running counts over the first delivered version of each record.

Each record counts once, through its first delivered version (smallest load
time); redeliveries and later revisions change nothing.  A
streaming aggregation keyed by record id keeps ``min(struct(loaded_at, ...))``:
its state (RocksDB on local disk, backed up in the checkpoint) is the set of
seen records with their first version.  Each batch appends the records that it
touched to a table; readers take the least version of each record there and
count.  So neither the order in which extracts arrive, nor how they are split
into batches, nor a replayed batch changes a count, and a first version that
arrives late corrects the counts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import hour_start, micros_between
from blotter.functions.geometry import DOWNTOWN_RING, Ring, ring_contains
from blotter.operators.bursts import incident_bursts
from blotter.operators.conform import conform_current_feed
from blotter.operators.feed_history import MICROS_PER_DAY
from blotter.operators.spatial import DEFAULT_CELL_SIZE
from blotter.streaming.feed_stream import read_current_stream, run_to_end, use_disk_state_store

DEFAULT_LATENESS_DAYS = 30


def timely(occurred_at: Column, loaded_at: Column, lateness_days: int) -> Column:
    """True when the row was loaded at most ``lateness_days`` after it occurred."""
    delay = micros_between(occurred_at, loaded_at)
    return occurred_at.isNotNull() & (delay <= F.lit(lateness_days * MICROS_PER_DAY))


def append_sink(output_dir: str):
    """``foreachBatch`` function appending each micro-batch's rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(output_dir)

    return write


def _start(df: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool):
    writer = (df.writeStream.outputMode("update").foreachBatch(append_sink(output_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def stream_first_versions(conformed: DataFrame, carry: dict[str, Column], output_dir: str,
                          checkpoint_dir: str, available_now: bool = True):
    """Keep each record's first version in state; append updated records to ``output_dir``."""
    version = F.struct(F.col("loaded_at"), *[c.alias(n) for n, c in carry.items()])
    firsts = conformed.groupBy("record_id").agg(F.min(version).alias("first"))
    return _start(firsts, output_dir, checkpoint_dir, available_now)


def read_first_versions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The carried columns of each record's first version, where it counts."""
    firsts = spark.read.parquet(output_dir).groupBy("record_id").agg(F.min("first").alias("first"))
    return firsts.where("first.counts").select("first.*")


def read_counts(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """Current counts by ``keys``: each record once, through its first version."""
    return read_first_versions(spark, output_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def stream_hourly_district_counts(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                                  pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                                  lateness_days: int = DEFAULT_LATENESS_DAYS, available_now: bool = True):
    """Keep first versions for counts per (district, hour) of records loaded on time."""
    use_disk_state_store(spark)
    conformed = conform_current_feed(read_current_stream(spark, source_dir, pattern, max_files_per_trigger))
    carry = {
        "district": F.col("district"),
        "hour_start": hour_start(F.col("occurred_at")),
        "counts": timely(F.col("occurred_at"), F.col("loaded_at"), lateness_days) & F.col("district").isNotNull(),
    }
    return stream_first_versions(conformed, carry, output_dir, checkpoint_dir, available_now)


def stream_region_daily_counts(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                               ring: Ring = DOWNTOWN_RING, pattern: str = "*.parquet",
                               max_files_per_trigger: int | None = None,
                               lateness_days: int = DEFAULT_LATENESS_DAYS, available_now: bool = True):
    """Keep first versions for counts per day of records inside ``ring`` and loaded on time."""
    use_disk_state_store(spark)
    conformed = conform_current_feed(read_current_stream(spark, source_dir, pattern, max_files_per_trigger))
    inside = F.coalesce(ring_contains(F.col("lon"), F.col("lat"), ring), F.lit(False))
    carry = {
        "date": F.to_date("occurred_at"),
        "counts": timely(F.col("occurred_at"), F.col("loaded_at"), lateness_days) & inside,
    }
    return stream_first_versions(conformed, carry, output_dir, checkpoint_dir, available_now)


def stream_located_incidents(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                             pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                             cell_size: float = DEFAULT_CELL_SIZE, lateness_days: int = DEFAULT_LATENESS_DAYS,
                             available_now: bool = True):
    """Keep first versions with their grid cell, for bursts of records loaded on time."""
    use_disk_state_store(spark)
    conformed = conform_current_feed(read_current_stream(spark, source_dir, pattern, max_files_per_trigger))
    cell = lambda c: F.floor(F.col(c) / F.lit(cell_size)).cast("bigint")
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    carry = {
        "cell_x": cell("lon"), "cell_y": cell("lat"),
        "occurred_at": F.col("occurred_at"), "incident_id": F.col("incident_id"),
        "counts": timely(F.col("occurred_at"), F.col("loaded_at"), lateness_days) & located,
    }
    return stream_first_versions(conformed, carry, output_dir, checkpoint_dir, available_now)


def update_bursts(spark: SparkSession, versions_dir: str, bursts_dir: str) -> DataFrame:
    """Write the bursts of all incidents streamed so far to a new table under ``bursts_dir`` and read it back.

    A late row can join two bursts, so the table is taken anew from the first
    versions and not added to.
    """
    path = f"{bursts_dir}/{uuid4().hex}"
    incident_bursts(read_first_versions(spark, versions_dir)).write.parquet(path)
    return spark.read.parquet(path)
