"""Merge the feeds, correct labels, drop incomplete rows, quarantine them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import CATEGORY_CORRECTIONS, correct_labels
from blotter.functions.parsing import finite_double
from blotter.operators.conform import CANONICAL_COLUMNS, REQUIRED_VALUES

MERGED_COLUMNS = ("feed", *CANONICAL_COLUMNS)


def union_feeds(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """All legacy rows plus the current snapshot, tagged with their feed.

    ``UNION ALL``: repeated incident numbers stay separate rows.
    """
    left = legacy.select(F.lit("legacy").alias("feed"), *CANONICAL_COLUMNS)
    right = current.select(F.lit("current").alias("feed"), *CANONICAL_COLUMNS)
    return left.unionByName(right)


def cast_coordinates(df: DataFrame, cols: Sequence[str] = ("lon", "lat"), dtype: str = "double") -> DataFrame:
    """Coordinate text to numbers; text that is not a finite decimal becomes null.

    ``dtype="float"`` reproduces 32-bit coordinates (steps of about 0.7 m
    in longitude, enough to move a point across a polygon edge).
    """
    return df.withColumns({c: finite_double(F.col(c)).cast(dtype) for c in cols})


def normalize_labels(df: DataFrame, mapping: Mapping[str, str] = CATEGORY_CORRECTIONS,
                     subset: Sequence[str] = ("category",)) -> DataFrame:
    """Apply whole-value label corrections to the ``subset`` columns only."""
    return df.withColumns({c: correct_labels(F.col(c), mapping) for c in subset})


def drop_incomplete(df: DataFrame, subset: Sequence[str] = REQUIRED_VALUES) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset``."""
    return df.na.drop(how="any", subset=list(subset))


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def missing_columns(columns: Sequence[str] = REQUIRED_VALUES):
    """Array of the names of null columns, in the given order."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine(df: DataFrame, columns: Sequence[str] = REQUIRED_VALUES,
               keys: Sequence[str] = ("feed", "record_id")) -> DataFrame:
    """Rows that cleaning drops, with the list of their missing columns."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).select(*keys, missing_columns(columns).alias("missing"))
