"""The cell and the time of an event line, read as numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.typed import COORDINATE_TYPE, clean

#: Wide enough to tell whether a coordinate is in range before it is rounded.
EXACT_COORDINATE = "decimal(38,28)"
#: Seconds since the epoch at the start of the year 10000.
YEAR_10000 = 253_402_300_800


def coordinate(cell: Column, limit: int) -> Column:
    """A number within ``limit`` on both sides of zero, rounded to six decimals; null for anything else."""
    exact = clean(cell).try_cast(EXACT_COORDINATE)
    return F.when(F.abs(exact) <= limit, exact.cast(COORDINATE_TYPE))


def event_seconds(cell: Column) -> Column:
    """Seconds since the epoch from plain digits; null for anything else."""
    digits = clean(cell)
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def cell_events(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines with a valid position as ``latitude, longitude, subscriber, at`` and the columns ``keep``.

    All spellings of a position give the same cell.  ``at`` is the event time in seconds, null if it isn't plain
    digits.  ``subscriber`` is exact text.
    """
    read = lines.where(L.field_count("value") >= L.EVENT_MIN_FIELDS).select(
        *keep,
        coordinate(L.field_text("value", L.LAT_INDEX), 90).alias("latitude"),
        coordinate(L.field_text("value", L.LON_INDEX), 180).alias("longitude"),
        L.field_text("value", L.EVENT_FIELDS.index("subscriber")).alias("subscriber"),
        event_seconds(L.field_text("value", L.EVENT_FIELDS.index("unix_time"))).alias("at"),
    )
    return read.where("latitude IS NOT NULL AND longitude IS NOT NULL")
