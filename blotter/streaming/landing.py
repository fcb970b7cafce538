"""Land conformed current-feed rows once each, surviving restarts.

A redelivered copy (same record and load time) is dropped by streaming
deduplication.  Extracts may arrive in any order, so the keys of landed
versions stay in the state, on local disk and in the checkpoint.  The Parquet file sink commits
each micro-batch atomically through its metadata log, so readers never see
a partial or repeated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.conform import conform_current_feed
from blotter.streaming.feed_stream import read_current_stream, run_to_end, use_disk_state_store


def land_current_feed(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                      pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start (and, with ``available_now``, finish) the landing stream."""
    use_disk_state_store(spark)
    stream = conform_current_feed(read_current_stream(spark, source_dir, pattern, max_files_per_trigger))
    unique = stream.dropDuplicates(["record_id", "loaded_at"])
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def read_landed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The landed rows (only committed micro-batches are visible)."""
    return spark.read.parquet(output_dir)
