"""Counting operators over parsed lines.

Every count is a ``groupBy(...).count()``: Spark aggregates partially inside
each map task before the shuffle, so a hot location or record is reduced to
one row per task and cannot overload a single reducer.  The functions work
unchanged on streaming DataFrames, where the same aggregation becomes
running state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.keys import location_lat, location_lon
from geopulse.functions.time import arrival_window, utc_day
from geopulse.functions.typed import day_label, to_bigint, to_decimal
from geopulse.operators.parsing import enriched_records, event_keys, located_lines

ENRICHED_BATCH_SECONDS = 5
EVENT_BATCH_SECONDS = 1


def location_counts(lines: DataFrame) -> DataFrame:
    """Accepted event lines per exact location text: ``location, count``."""
    return located_lines(lines).groupBy("location").count()


def subscriber_key_counts(lines: DataFrame) -> DataFrame:
    """Accepted event lines per ``dataset;subscriber`` key."""
    return event_keys(lines).groupBy("subscriber_key").count()


def typed_location_counts(lines: DataFrame) -> DataFrame:
    """Accepted lines per numeric (latitude, longitude); spellings of one position merge.

    Lines are first counted per exact location text, so the decimal
    conversion runs once per distinct spelling instead of once per line;
    the spellings of one position are then added up.
    """
    per_text = location_counts(lines)
    typed = per_text.select(
        to_decimal(location_lat("location")).alias("latitude"),
        to_decimal(location_lon("location")).alias("longitude"),
        "count",
    ).dropna(subset=["latitude", "longitude"])
    return typed.groupBy("latitude", "longitude").agg(F.sum("count").alias("count"))


def daily_location_counts(lines: DataFrame) -> DataFrame:
    """Accepted lines per normalised day label (``MM.dd``) and location.

    Lines are counted per exact label text first; the label is normalised
    once per distinct text and the spellings of one day are added up.
    """
    per_text = located_lines(lines).groupBy(L.field_text("value", 0).alias("label"), "location").count()
    labelled = per_text.withColumn("day", day_label("label")).filter(F.col("day").isNotNull())
    return labelled.groupBy("day", "location").agg(F.sum("count").alias("count"))


def seed_counts(counts: DataFrame, seed: DataFrame, on: str = "location") -> DataFrame:
    """Counts plus seed counts per key; a key stated twice in the seed adds both rows.

    For a complete snapshot (a table, or one ``foreachBatch`` snapshot).
    """
    both = counts.select(on, "count").unionByName(seed.select(on, F.col("count").cast("bigint")))
    return both.groupBy(on).agg(F.sum("count").alias("count"))


def seeded_location_counts(lines: DataFrame, seed: DataFrame) -> DataFrame:
    """Feed counts plus seed counts per exact location, in one aggregation.

    Each accepted line contributes 1 and each seed row its count to the same
    ``groupBy``, so the feed and seed are combined with a single shuffle.
    """
    ones = located_lines(lines).select("location", F.lit(1).cast("bigint").alias("count"))
    return seed_counts(ones, seed)


def add_seed(changed: DataFrame, seed: DataFrame, on: str = "location") -> DataFrame:
    """Add seed sums to changed-only running counts, without adding seed-only keys."""
    sums = seed.groupBy(on).agg(F.sum("count").alias("_seed"))
    return changed.join(sums, on, "left").withColumn(
        "count", F.col("count") + F.coalesce(F.col("_seed"), F.lit(0))
    ).drop("_seed")


def filter_counts(counts: DataFrame, predicate: Column | None = None, min_count: int | None = None) -> DataFrame:
    """Keep some counted keys; counts themselves are never changed."""
    if predicate is None:
        predicate = F.lit(True) if min_count is None else F.col("count") >= min_count
    return counts.filter(predicate)


def exclude_keys(counts: DataFrame, blocklist: DataFrame, on: str = "location") -> DataFrame:
    """Counts without blocklisted keys (exact text); repeated blocklist rows change nothing."""
    return counts.join(blocklist.select(on), on, "left_anti")


def excluded_total(counts: DataFrame, blocklist: DataFrame, on: str = "location") -> DataFrame:
    """One row: the summed count of blocklisted keys, each key once; 0 when none."""
    blocked = counts.join(blocklist.select(on), on, "left_semi")
    return blocked.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("excluded"))


def batch_location_counts(lines: DataFrame, seconds: int = EVENT_BATCH_SECONDS, at: str = "received_at") -> DataFrame:
    """Accepted lines per arrival window and location; nothing carries over between windows."""
    ok = located_lines(lines).withColumn("batch_start", arrival_window(at, seconds))
    return ok.groupBy("batch_start", "location").count()


# Enriched fields that identify a demographic group, and their output names.
_DEMOGRAPHIC = (("latitude", "lat"), ("longitude", "lon"), ("sex", "sex"), ("age", "age"))


def _enriched(lines: DataFrame, seconds: int | None, at: str) -> DataFrame:
    """Kept enriched lines as ``[batch_start,] record, lat, lon, sex, age[, line_id]``."""
    window = [arrival_window(at, seconds).alias("batch_start")] if seconds else []
    demographic = [L.field_text("value", L.ENRICHED_FIELDS.index(n)).alias(a) for n, a in _DEMOGRAPHIC]
    ids = ["line_id"] if "line_id" in lines.columns else []
    return enriched_records(lines).select(*window, "record", *demographic, *ids)


DEMOGRAPHIC_KEYS = tuple(a for _, a in _DEMOGRAPHIC)


def batch_record_counts(
    lines: DataFrame, seconds: int = ENRICHED_BATCH_SECONDS, at: str = "received_at", keys=("record",)
) -> DataFrame:
    """Identical enriched records per arrival window; counts restart every window.

    ``keys`` may be ``("record",)`` (whole 16-field record) or any of the
    demographic columns ``lat, lon, sex, age``.
    """
    recs = _enriched(lines, seconds, at)
    return recs.groupBy("batch_start", *keys).count()


def repeated_records(lines: DataFrame, seconds: int = ENRICHED_BATCH_SECONDS, at: str = "received_at") -> DataFrame:
    """Records seen at least twice in one arrival window, with their first and last line ids."""
    recs = _enriched(lines, seconds, at)
    grouped = recs.groupBy("batch_start", "record").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return grouped.filter(F.col("count") >= 2)


def location_demographics(lines: DataFrame) -> DataFrame:
    """Kept enriched lines per (lat, lon, sex, age) over the whole feed."""
    return _enriched(lines, None, "received_at").groupBy(*DEMOGRAPHIC_KEYS).count()


def with_demographics(counts: DataFrame) -> DataFrame:
    """``counts`` by ``record`` with the demographic fields cut from the record."""
    return counts.withColumns({a: L.field_text("record", L.ENRICHED_FIELDS.index(n)) for n, a in _DEMOGRAPHIC})


def record_counts(lines: DataFrame) -> DataFrame:
    """Kept enriched lines per distinct record over the whole input, with its demographic fields."""
    counts = enriched_records(lines).groupBy("record").count()
    return with_demographics(counts).select("record", *DEMOGRAPHIC_KEYS, "count")


LATE_AFTER_SECONDS = 3600


def late_line_report(lines: DataFrame, late_after: int = LATE_AFTER_SECONDS, at: str = "received_at") -> DataFrame:
    """Per UTC arrival day: accepted lines, late lines and how late they arrived.

    A line is late when its arrival trails its event time (field 6, epoch
    seconds) by more than ``late_after`` seconds.  Delays are summarised
    with approximate percentiles, so each day keeps a fixed-size summary
    however many lines it has.
    """
    ok = located_lines(lines).select(
        utc_day(at).alias("arrival_day"),
        (F.unix_seconds(F.col(at)) - to_bigint(L.field_text("value", 5))).alias("delay"),
    )
    late = F.col("delay") > late_after
    return ok.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay").isNull(), F.lit(1))).alias("no_event_time"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.percentile_approx(F.when(late, F.col("delay")), 0.5).alias("late_median_seconds"),
        F.percentile_approx(F.when(late, F.col("delay")), 0.95).alias("late_p95_seconds"),
        F.max(F.when(late, F.col("delay"))).alias("late_max_seconds"),
    )
