"""Conform the two feeds to the canonical incident columns.

Canonical columns: ``record_id bigint, incident_id string, category string,
district string, lon double, lat double, occurred_at timestamp_ntz``; the
current feed also keeps ``loaded_at``, the load time of its extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import upper_labels
from blotter.functions.parsing import (
    finite_double,
    join_date_time,
    parse_clock12_timestamp,
    parse_clock24_timestamp,
)

CANONICAL_COLUMNS = ("record_id", "incident_id", "category", "district", "lon", "lat", "occurred_at")
REQUIRED_VALUES = ("incident_id", "category", "district", "lon", "lat", "occurred_at")


def conform_legacy_feed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Legacy rows as canonical columns; labels keep their case and spacing.

    ``keep`` names extra source columns to carry along unchanged.
    """
    return df.select(
        F.col("pd_id").cast("bigint").alias("record_id"),
        F.col("incidnt_num").alias("incident_id"),
        F.col("category").alias("category"),
        F.col("pd_district").alias("district"),
        finite_double(F.col("x")).alias("lon"),
        finite_double(F.col("y")).alias("lat"),
        parse_clock24_timestamp(join_date_time(F.col("date"), F.col("time"))).alias("occurred_at"),
        *[F.col(c) for c in keep],
    )


def conform_current_feed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current-feed rows as canonical columns plus ``loaded_at``.

    Labels are upper-cased without trimming; the 12-hour incident time is
    parsed strictly.  Every delivered row is kept, repeats included.
    """
    return df.select(
        F.col("row_id").cast("bigint").alias("record_id"),
        F.col("incident_number").alias("incident_id"),
        upper_labels(F.col("incident_category")).alias("category"),
        upper_labels(F.col("police_district")).alias("district"),
        finite_double(F.col("longitude")).alias("lon"),
        finite_double(F.col("latitude")).alias("lat"),
        parse_clock12_timestamp(F.col("incident_datetime")).alias("occurred_at"),
        F.col("data_loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *[F.col(c) for c in keep],
    )
