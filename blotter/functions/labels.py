"""Label normalisation and printable percentages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category spelling corrections between the two feeds' vocabularies:
# whole-value, case-sensitive, applied once (not chained).  WARRANT maps to
# itself on purpose; it is kept so the correction list stays complete.
CATEGORY_CORRECTIONS: dict[str, str] = {
    "FAMILY OFFENSES": "FAMILY OFFENSE",
    "FORGERY AND COUNTERFEITING": "FORGERY/COUNTERFEITING",
    "HUMAN TRAFFICKING, COMMERCIAL SEX ACTS": "HUMAN TRAFFICKING (A), COMMERCIAL SEX ACTS",
    "LARCENY THEFT": "LARCENY/THEFT",
    "MOTOR VEHICLE THEFT?": "MOTOR VEHICLE THEFT",
    "WARRANT": "WARRANT",
    "WEAPONS OFFENCE": "WEAPONS OFFENSE",
}


def upper_labels(col: Column) -> Column:
    """Upper-case a label without trimming it; null stays null."""
    return F.upper(col)


def correct_labels(col: Column, mapping: Mapping[str, str] = CATEGORY_CORRECTIONS) -> Column:
    """Replace values equal in full to a mapping key; one pass, no chaining."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def percent_label(pct: Column) -> Column:
    """``12.5 %``: the shortest decimal of ``pct`` followed by `` %``.

    Spark's double-to-text cast already writes the shortest round-trip
    decimal with at least one digit after the point.
    """
    return F.concat(pct.cast("string"), F.lit(" %"))


def rounded_percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` rounded half-to-even at two decimals."""
    return F.bround(part / total * F.lit(100.0) * F.lit(100.0), 0) / F.lit(100.0)
