"""Readers for the incident feeds and the study-area polygons."""

from blotter.sources.feeds import (
    CURRENT_SCHEMA,
    LEGACY_SCHEMA,
    STUDY_AREA_SCHEMA,
    MissingColumnsError,
    read_current_feed,
    read_legacy_feed,
    read_study_areas,
    scan_csv,
)

__all__ = [
    "CURRENT_SCHEMA",
    "LEGACY_SCHEMA",
    "STUDY_AREA_SCHEMA",
    "MissingColumnsError",
    "read_current_feed",
    "read_legacy_feed",
    "read_study_areas",
    "scan_csv",
]
