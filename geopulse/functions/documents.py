"""JSON documents for the dashboard.

Documents are compact JSON with a fixed key order, produced by ``to_json``
over a struct, so escaping follows the JSON standard and strings keep their
text exactly.  Null fields are written as ``null`` instead of being dropped,
so every document has every key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.functions.keys import location_struct
from geopulse.functions.lines import _col

_KEEP_NULLS = {"ignoreNullFields": "false"}


def location_document(location: str | Column, count: str | Column, timestamp: Column) -> Column:
    """``{"location":{"lat":..,"lon":..},"timestamp":..,"count":n}`` for one location key."""
    return F.to_json(
        F.struct(
            location_struct(location).alias("location"),
            timestamp.alias("timestamp"),
            _col(count).cast("bigint").alias("count"),
        ),
        _KEEP_NULLS,
    )


def demographic_document(
    lat: str | Column,
    lon: str | Column,
    sex: str | Column,
    age: str | Column,
    count: str | Column,
    timestamp: Column,
) -> Column:
    """``{"location":{"lat","lon"},"sex","age","timestamp","count"}`` for one record."""
    return F.to_json(
        F.struct(
            F.struct(_col(lat).alias("lat"), _col(lon).alias("lon")).alias("location"),
            _col(sex).alias("sex"),
            _col(age).alias("age"),
            timestamp.alias("timestamp"),
            _col(count).cast("bigint").alias("count"),
        ),
        _KEEP_NULLS,
    )


def document_id(*parts: str | Column) -> Column:
    """Stable document id: SHA-256 of the parts, so a replayed batch resends the same ids."""
    return F.sha2(F.concat_ws("\u0001", *[_col(p).cast("string") for p in parts]), 256)
