"""The current feed as a stream of extract files, and shared sinks.

Extracts land as Parquet files in a folder; the stream picks up new files
in arrival order, a bounded number per micro-batch.  Every job keeps its
progress in a checkpoint folder, so a restarted job neither loses nor
repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.feeds import CURRENT_REQUIRED, CURRENT_SCHEMA, MissingColumnsError

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB on local disk unless configured otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_current_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the extracts in ``folder`` whose names match ``pattern``: files, or folders of part files."""
    path = f"{folder.rstrip('/')}/{pattern}"
    existing = spark.read.parquet(path).columns
    missing = [c for c in CURRENT_REQUIRED if c not in existing]
    if missing:
        raise MissingColumnsError(f"current feed lacks required columns: {', '.join(missing)}")
    reader = spark.readStream.schema(CURRENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

