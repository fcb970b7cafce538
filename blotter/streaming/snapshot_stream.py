"""Maintain the latest-version snapshot continuously from the extract stream.

Each micro-batch adds its versions to the store of extracts, from which one
aggregation takes the newest version of each record.  So a batch that a restart
applies again changes nothing, an older version arriving late never replaces a
newer one, and a new checkpoint can go on with an old table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.conform import conform_current_feed
from blotter.sources.extract_store import append_new_versions
from blotter.streaming.feed_stream import read_current_stream, run_to_end


def stream_snapshot(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream that keeps the store at ``table_dir``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        append_new_versions(batch, table_dir)

    stream = conform_current_feed(read_current_stream(spark, source_dir, pattern, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query
