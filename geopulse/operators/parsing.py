"""Validation and parsing of raw line feeds.

Status, field count and keys are string cuts of the line, so counting jobs
never build an array per line; the parsers that need every named field
split the line once, after filtering.  Only ``ok`` lines are parsed; the
rest keep their status so that they can be routed to a quarantine table.
All functions accept batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.keys import subscriber_key
from geopulse.functions.typed import to_bigint, to_decimal, to_int, to_local_time


def classify_lines(lines: DataFrame, min_fields: int = L.EVENT_MIN_FIELDS, value: str = "value") -> DataFrame:
    """Add ``n_fields`` (INT) and ``status`` to every line.

    ``status`` is ``blank``, ``short`` (under ``min_fields``), ``header`` or
    ``ok``, in that order of precedence.
    """
    return lines.withColumn("n_fields", L.field_count(value).cast("int")).withColumn(
        "status", L.line_status(value, min_fields)
    )


def accepted_lines(lines: DataFrame, min_fields: int = L.EVENT_MIN_FIELDS, value: str = "value") -> DataFrame:
    """Only the ``ok`` lines."""
    return lines.filter(L.line_status(value, min_fields) == L.OK)


def kept_enriched_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Enriched lines that are not blank and have at least 16 fields (header text included)."""
    v = F.col(value)
    return lines.filter(~L.is_blank(v) & (L.field_count(v) >= L.ENRICHED_MIN_FIELDS))


def _named(value: str, names, ok=None):
    fields = L.split_fields(value)
    if ok is None:
        return [L.field(fields, i).alias(n) for i, n in enumerate(names)]
    return [F.when(ok, L.field(fields, i)).alias(n) for i, n in enumerate(names)]


def parse_events(lines: DataFrame, keep=("line_id",), value: str = "value") -> DataFrame:
    """Accepted event lines as the eight named text fields; later fields ignored."""
    ok = accepted_lines(lines, L.EVENT_MIN_FIELDS, value)
    return ok.select(*keep, *_named(value, L.EVENT_FIELDS))


def parse_enriched(lines: DataFrame, keep=("line_id",), value: str = "value") -> DataFrame:
    """Kept enriched lines (16 fields or more) as the sixteen named text fields."""
    kept = kept_enriched_lines(lines, value)
    return kept.select(*keep, *_named(value, L.ENRICHED_FIELDS))


def enriched_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Kept enriched lines with their 16-field ``record`` text (fields 1 to 16, exact)."""
    return kept_enriched_lines(lines, value).withColumn(
        "record", L.leading_fields(value, L.ENRICHED_MIN_FIELDS)
    )


def located_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted event lines with their ``location`` key (fields 7 and 8 as exact text)."""
    return accepted_lines(lines, L.EVENT_MIN_FIELDS, value).withColumn("location", L.location_text(value))


def event_keys(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted event lines with their ``location`` and ``subscriber_key``."""
    return located_lines(lines, value).withColumn(
        "subscriber_key", subscriber_key(L.field_text(value, 0), L.field_text(value, 1))
    )


def typed_events(parsed: DataFrame) -> DataFrame:
    """Convert parsed event text to typed columns; unconvertible cells become null.

    ``event_type`` INT, ``unix_time`` BIGINT, ``local_time`` TIMESTAMP_NTZ,
    ``latitude`` and ``longitude`` DECIMAL(9,6).  Other columns are kept.
    """
    return (
        parsed.withColumn("event_type", to_int("event_type"))
        .withColumn("local_time", to_local_time("local_time"))
        .withColumn("unix_time", to_bigint("unix_time"))
        .withColumn("latitude", to_decimal("latitude"))
        .withColumn("longitude", to_decimal("longitude"))
    )


TYPED_COLUMNS = ("event_type", "local_time", "unix_time", "latitude", "longitude")


def typed_extract(extract: DataFrame) -> DataFrame:
    """Typed event extract plus ``bad_cells``: non-null cells that failed to convert."""
    typed = typed_events(extract.select(*extract.columns, *[F.col(c).alias(f"_raw_{c}") for c in TYPED_COLUMNS]))
    bad = sum(
        (F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).cast("int") for c in TYPED_COLUMNS
    )
    return typed.withColumn("bad_cells", bad.cast("int")).drop(*[f"_raw_{c}" for c in TYPED_COLUMNS])


def split_for_ingest(lines: DataFrame, names, min_fields: int, value: str = "value") -> DataFrame:
    """Every line with its status, its named fields when ok (else null) and ``raw`` when not ok."""
    classified = lines.withColumn("status", L.line_status(value, min_fields))
    ok = F.col("status") == L.OK
    return classified.select(
        *[c for c in lines.columns if c != value],
        "status",
        *_named(value, names, ok),
        F.when(~ok, F.col(value)).alias("raw"),
    )
