"""Column expressions used by the operators (all JVM-side, no Python UDFs)."""
from blotter.functions.geometry import Ring, normalize_ring, ring_column_contains, ring_contains
from blotter.functions.labels import CATEGORY_CORRECTIONS, correct_labels, percent_label, upper_labels
from blotter.functions.parsing import (
    finite_double,
    join_date_time,
    parse_clock12_timestamp,
    parse_clock24_timestamp,
    strip_space,
)

__all__ = [
    "CATEGORY_CORRECTIONS",
    "Ring",
    "correct_labels",
    "finite_double",
    "join_date_time",
    "normalize_ring",
    "parse_clock12_timestamp",
    "parse_clock24_timestamp",
    "percent_label",
    "ring_column_contains",
    "ring_contains",
    "strip_space",
    "upper_labels",
]
