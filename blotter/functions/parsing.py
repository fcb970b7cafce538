"""Strict, zone-free parsing of the feeds' text fields.

The feeds carry wall-clock times without a zone.  Parsing therefore never
goes through the session time zone: the text's shape is checked (digits
mapped to ``d`` with ``translate``, much cheaper than a regular expression
on every row), the parts are cut at fixed positions and assembled with
``try_make_timestamp_ntz``, which yields null for impossible dates such as
30 February.  Numbers are checked for plain decimal characters before
casting, because Spark's cast also accepts Java-style suffixes (``1.5d``)
and ``NaN``/``Infinity``.  The regular expressions below state the same
formats for readers and for expected-result SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# MM/dd/yyyy-HH:mm with two-digit month, day, hour and minute.
CLOCK24_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})-([0-9]{2}):([0-9]{2})$"

# yyyy/MM/dd h:mm:ss AM|PM with a one- or two-digit hour.
CLOCK12_PATTERN = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)$"

# The same formats as digit shapes (every digit written as d).
CLOCK24_SHAPE = "dd/dd/dddd-dd:dd"
CLOCK12_SHAPES = tuple(f"dddd/dd/dd {h}:dd:dd {m}" for h in ("d", "dd") for m in ("AM", "PM"))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.trim(col, F.lit(" \t\n\r\f\u000b"))


def finite_double(col: Column) -> Column:
    """Text to double; anything that is not a finite decimal number is null.

    Only digits, sign, point and exponent characters may appear (a cheap
    character map, no regular expression); the cast then rejects malformed
    arrangements such as ``-122.41.5``.  Spellings such as ``NaN``,
    ``Infinity`` or ``1.5d``, which the cast alone would accept, fail the
    character test; an out-of-range exponent casts to infinity and is
    nulled by the final comparison.
    """
    text = strip_space(col)
    plain = F.translate(text, "0123456789+-.eE", "") == F.lit("")
    value = F.when(plain, text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def join_date_time(date: Column, time: Column, sep: str = "-") -> Column:
    """``date || sep || time``; null when either part is null."""
    return F.concat(date, F.lit(sep), time)


def _shape(text: Column) -> Column:
    """The text with every digit replaced by ``d``: a cheap format check."""
    return F.translate(text, "0123456789", "dddddddddd")


def _int(col: Column) -> Column:
    return col.try_cast("int")


def parse_clock24_timestamp(text: Column) -> Column:
    """Parse ``MM/dd/yyyy-HH:mm`` strictly as a TIMESTAMP_NTZ wall-clock time.

    After one pattern test the fields sit at fixed positions.
    """
    ts = F.try_make_timestamp_ntz(
        _int(F.substring(text, 7, 4)), _int(F.substring(text, 1, 2)), _int(F.substring(text, 4, 2)),
        _int(F.substring(text, 12, 2)), _int(F.substring(text, 15, 2)), F.lit(0))
    return F.when(_shape(text) == F.lit(CLOCK24_SHAPE), ts)


def parse_clock12_timestamp(text: Column) -> Column:
    """Parse ``yyyy/MM/dd h:mm:ss AM|PM`` as a TIMESTAMP_NTZ wall-clock time.

    The hour must be 1-12 (leading zero optional); 12 AM is hour 0 and
    12 PM is hour 12.  Any other hour, a missing marker or a seconds value
    of 60 or more gives null.  After one pattern test the date sits at
    fixed positions and the clock splits on its separators.
    """
    clock = F.split(F.substring(text, 12, 11), "[: ]")
    hour12 = _int(F.get(clock, 0))
    second = _int(F.get(clock, 2))
    pm = F.get(clock, 3) == F.lit("PM")
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(
        _int(F.substring(text, 1, 4)), _int(F.substring(text, 6, 2)), _int(F.substring(text, 9, 2)),
        hour24, _int(F.get(clock, 1)), second)
    valid = _shape(text).isin(*CLOCK12_SHAPES) & hour12.between(1, 12) & (second < 60)
    return F.when(valid, ts)
