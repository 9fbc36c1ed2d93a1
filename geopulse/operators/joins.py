"""Joining events to customer profiles by subscriber.

The profile table is joined by exact subscriber text; nulls never match.
The planner decides between broadcast and shuffle joins from measured sizes
(adaptive execution), and splits a skewed subscriber's partition when one
subscriber carries a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.operators.parsing import accepted_lines

PROFILE_COLUMNS = L.PROFILE_FIELDS


def event_subscribers(lines: DataFrame) -> DataFrame:
    """Accepted event lines with ``subscriber``, ``latitude`` and ``longitude`` text."""
    ok = accepted_lines(lines)
    return ok.select(
        "line_id",
        L.field_text("value", 1).alias("subscriber"),
        L.field_text("value", L.LAT_INDEX).alias("latitude"),
        L.field_text("value", L.LON_INDEX).alias("longitude"),
    )


def enrich_events(events: DataFrame, profiles: DataFrame, on: str = "subscriber") -> DataFrame:
    """One row per (event, profile) pair with equal ``on`` text; unmatched events give none.

    Works for a batch or streaming ``events`` and a static ``profiles`` table.
    """
    prof = profiles.select(F.col("row_no").alias("profile_row_no"), on, *PROFILE_COLUMNS).filter(
        F.col(on).isNotNull()
    )
    joined = events.join(prof, on, "inner")
    return joined.select("line_id", "profile_row_no", on, "latitude", "longitude", *PROFILE_COLUMNS)


def enrichment_coverage(events: DataFrame, profiles: DataFrame, on: str = "subscriber") -> DataFrame:
    """One row: accepted lines, and how many find no, one or several profiles.

    Lines are counted per subscriber before the join, so the join sees one
    row per subscriber on each side and a hot subscriber cannot skew it.
    """
    per_subscriber = events.groupBy(on).agg(F.count(F.lit(1)).alias("_lines"))
    per_profile = profiles.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_profiles"))
    joined = per_subscriber.join(per_profile, on, "left").withColumn(
        "_profiles", F.coalesce(F.col("_profiles"), F.lit(0))
    )

    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_lines")).otherwise(0)), F.lit(0)).cast("bigint")

    summary = joined.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("accepted"),
        lines_where(F.col("_profiles") == 0).alias("unmatched"),
        lines_where(F.col("_profiles") == 1).alias("single"),
        lines_where(F.col("_profiles") > 1).alias("multiple"),
    )
    return summary.withColumn(
        "match_share",
        F.when(F.col("accepted") > 0, (F.col("single") + F.col("multiple")) / F.col("accepted")),
    )
