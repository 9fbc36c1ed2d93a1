"""Time expressions: report stamps and arrival batches.

Report stamps and days are in UTC whatever the session time zone is.  They are
computed from the seconds since the epoch, never through a local clock, which
skips and repeats hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.functions.lines import _col

# The dashboard's report stamps run one hour behind the clock they are read from.
DEFAULT_OFFSET_HOURS = -1


def timestamp_literal(at: dt.datetime | str) -> Column:
    """A TIMESTAMP literal; a naive ``datetime`` or text is read as UTC."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    micros = int(at.timestamp()) * 1_000_000 + at.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_text(ts: str | Column, precision: str) -> Column:
    """A TIMESTAMP as zoneless text of its UTC wall clock, to the ``minute`` or to the ``micros``."""
    second = F.pmod(F.unix_seconds(_col(ts)), F.lit(86_400))

    def two(number: Column) -> Column:
        return F.lpad(F.floor(number).cast("string"), 2, "0")

    text = F.concat(utc_day(ts).cast("string"), F.lit("T"), two(second / 3600), F.lit(":"), two(second % 3600 / 60))
    if precision == "minute":
        return text
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000)).cast("string")
    return F.concat(text, F.lit(":"), two(second % 60), F.lit("."), F.lpad(micros, 6, "0"))


def shift_hours(ts: str | Column, hours: int) -> Column:
    """``ts`` plus a whole number of hours (negative to go back)."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(hours))


def report_time(
    at: str | Column | None = None,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
    precision: str = "minute",
) -> Column:
    """Report stamp: ``at`` (default: the batch's current time) plus the offset.

    ``precision`` is ``minute`` (``yyyy-MM-ddTHH:mm``, seconds dropped, not
    rounded) or ``micros`` (``yyyy-MM-ddTHH:mm:ss.SSSSSS``).
    """
    base = F.current_timestamp() if at is None else _col(at)
    if precision not in ("minute", "micros"):
        raise ValueError("precision must be 'minute' or 'micros'")
    return utc_text(shift_hours(base, offset_hours), precision)


def arrival_window(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long window, aligned to the epoch, holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86_400).cast("int"))
