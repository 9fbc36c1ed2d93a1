"""Render rows as unquoted ``;``-delimited lines, the wire format of the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.functions.lines import SEP, _col

# How the resampling feeder writes a missing cell.
NULL_TOKEN = "nan"


def encode_line(columns: Sequence[str | Column], sep: str = SEP, null: str | None = NULL_TOKEN) -> Column:
    """Join cells with ``sep``, unquoted; a null cell becomes ``null`` text.

    Every cell is replaced before joining, because ``concat_ws`` alone skips
    nulls and would shift later fields.  ``null=""`` writes empty fields.
    """
    token = F.lit("" if null is None else null)
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), token) for c in columns])
