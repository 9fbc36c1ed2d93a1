"""Column expressions for raw ``;``-delimited lines.

A line is split on every ``;`` with no quoting, no trimming and trailing
empty fields kept, so ``a;b;;`` has four fields and an empty line has one.

Status and keys are computed with string functions on the line itself
(counting ``;`` and cutting at the n-th ``;``), which allocates no array
per line; ``split_fields`` builds the array only where every named field is
needed.  Array fields are read with ``get``, which yields null past the end
instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = ";"

# Names of the eight event fields, in line order.
EVENT_FIELDS = (
    "dataset",
    "subscriber",
    "tac",
    "event_type",
    "local_time",
    "unix_time",
    "latitude",
    "longitude",
)

# Names of the eight profile fields that follow the event fields in an
# enriched line, in line order.
PROFILE_FIELDS = (
    "zip",
    "sex",
    "age",
    "is_private",
    "is_business",
    "has_bundle",
    "arpu",
    "sim_4g",
)

ENRICHED_FIELDS = EVENT_FIELDS + PROFILE_FIELDS

EVENT_MIN_FIELDS = len(EVENT_FIELDS)
ENRICHED_MIN_FIELDS = len(ENRICHED_FIELDS)

# Fields 7 and 8 of the extract's header line; a line carrying exactly these
# two words there is the replayed header, not an event.
HEADER_LATITUDE = "latitude"
HEADER_LONGITUDE = "longitude"

LAT_INDEX = EVENT_FIELDS.index("latitude")
LON_INDEX = EVENT_FIELDS.index("longitude")

# Line statuses, in the order they are tested.
BLANK, SHORT, HEADER, OK = "blank", "short", "header", "ok"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: str | Column) -> Column:
    """All fields of a line: split on every ``;``, trailing empties kept."""
    return F.split(_col(value), SEP, -1)


def field(fields: str | Column, index: int) -> Column:
    """0-based field of a split line, or null when the line is shorter."""
    return F.get(_col(fields), index)


# White space as a line test sees it: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def is_blank(value: str | Column) -> Column:
    """True for a missing or empty line, or one made of white space only."""
    v = _col(value)
    return v.isNull() | (F.btrim(v, F.lit(WHITE_SPACE)) == "")


def field_count(value: str | Column) -> Column:
    """Number of fields: one more than the number of ``;`` (an empty line has one)."""
    v = _col(value)
    return F.length(v) - F.length(F.replace(v, F.lit(SEP), F.lit(""))) + 1


def field_span(value: str | Column, first: int, last: int) -> Column:
    """Fields ``first`` to ``last`` (0-based, inclusive) joined by ``;``, cut from the line.

    Only meaningful for lines with more than ``last`` fields.
    """
    upto = F.substring_index(_col(value), SEP, last + 1)
    return F.substring_index(upto, SEP, -(last - first + 1))


def field_text(value: str | Column, index: int) -> Column:
    """One field (0-based) cut from the line; for lines with more than ``index`` fields."""
    return field_span(value, index, index)


def location_text(value: str | Column) -> Column:
    """``latitude;longitude`` (fields 7 and 8) as exact text."""
    return field_span(value, LAT_INDEX, LON_INDEX)


def line_status(value: str | Column, min_fields: int) -> Column:
    """``blank``, ``short``, ``header`` or ``ok``; the first test that holds wins.

    Extra fields never reject a line.
    """
    return (
        F.when(is_blank(value), F.lit(BLANK))
        .when(field_count(value) < min_fields, F.lit(SHORT))
        .when(location_text(value) == f"{HEADER_LATITUDE}{SEP}{HEADER_LONGITUDE}", F.lit(HEADER))
        .otherwise(F.lit(OK))
    )


def leading_fields(value: str | Column, count: int) -> Column:
    """The first ``count`` fields of a line as text (later fields dropped)."""
    return F.substring_index(_col(value), SEP, count)
