"""The current feed's deliveries, stored as Parquet by the day or month of their load.

The store holds every delivered row, conformed.  The newest version of each
record is one aggregation over it, so nothing is ever merged in place and rows
that are stored twice change no snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.snapshot import latest_by_key

ROW_COLUMNS = ("record_id bigint, incident_id string, category string, district string, lon double, lat double, "
               "occurred_at timestamp_ntz, loaded_at timestamp_ntz")
VERSION = ["record_id", "loaded_at"]


def _write(delivered: DataFrame, store_dir: str, mode: str, period: Column) -> None:
    dated = delivered.withColumn("load_period", period)
    # Each period goes to few files, and one of very many rows to several tasks.
    (dated.hint("rebalance", "load_period").write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_period").parquet(store_dir))


def replace_load_dates(delivered: DataFrame, store_dir: str) -> None:
    """Store conformed rows; each load date among them replaces all that was stored for it."""
    _write(delivered, store_dir, "overwrite", F.to_date("loaded_at"))


def read_extracts(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """All stored rows with the first day of their ``load_period``, or None where nothing is stored yet."""
    try:
        return spark.read.schema(f"{ROW_COLUMNS}, load_period date").parquet(store_dir)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_new_versions(delivered: DataFrame, store_dir: str) -> None:
    """Store the conformed rows whose record and load time aren't stored yet.

    A write that stopped half-way is completed by the next one, extracts may come
    in any order, and storing an extract again adds nothing.  Rows are kept by load
    month, and only the stored months that are delivered again are compared.
    """
    stored = read_extracts(delivered.sparkSession, store_dir)
    if stored is not None:
        first, last = delivered.agg(F.trunc(F.min("loaded_at"), "month"), F.to_date(F.max("loaded_at"))).first()
        known = stored.where(F.col("load_period").between(F.lit(first), F.lit(last))).select(*VERSION)
        delivered = delivered.join(known, VERSION, "left_anti").select(*delivered.columns)
    _write(delivered, store_dir, "append", F.trunc("loaded_at", "month"))


def read_snapshot(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The newest stored version of each record."""
    stored = read_extracts(spark, store_dir)
    return None if stored is None else latest_by_key(stored.drop("load_period"))


def load_date_report(stored: DataFrame) -> DataFrame:
    """``load_date, n_delivered, n_new, n_revised, n_copies``: what each load date brought.

    A record's first version by load time is new, its others are revisions, and
    further rows of one version are copies.
    """
    versions = stored.groupBy("record_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    firsts = versions.groupBy("record_id").agg(F.min("loaded_at").alias("loaded_at"))
    none = F.lit(0).alias
    parts = versions.select("loaded_at", "n", F.lit(1).alias("versions"), none("new")).union(
        firsts.select("loaded_at", none("n"), none("versions"), F.lit(1).alias("new")))
    total = lambda c: F.sum(c).cast("bigint")
    return (parts.groupBy(F.to_date("loaded_at").alias("load_date"))
            .agg(total("n").alias("n_delivered"), total("new").alias("n_new"),
                 total(F.col("versions") - F.col("new")).alias("n_revised"),
                 total(F.col("n") - F.col("versions")).alias("n_copies")))
