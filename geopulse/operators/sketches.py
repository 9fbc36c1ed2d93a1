"""Bounded-memory summaries of the event feed: distinct subscribers and busiest locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.operators.parsing import located_lines

# Log2 of the buckets of a distinct-count sketch: at most 16 KiB per location,
# exact for small locations and within about 1% for large ones.
DISTINCT_LG_BUCKETS = 14
TOP_K = 100
# Counters kept by the busiest-location sketch.
TRACKED_ITEMS = 10_000
# Tasks that merge the scan tasks' sketches before the last one merges theirs.
MERGING_TASKS = 64


def approx_subscribers_per_location(lines: DataFrame, lg_buckets: int = DISTINCT_LG_BUCKETS) -> DataFrame:
    """Per location: distinct subscriber texts (estimated) and the exact number of lines.

    Every location keeps one HyperLogLog sketch of bounded size, merged
    across tasks, so one pass over the feed is enough and memory per location
    does not grow with its traffic.  Estimates are capped at the line count,
    which bounds the true value.
    """
    located = located_lines(lines).select("location", L.field_text("value", 1).alias("subscriber"))
    # The sketch skips empty strings, so every text gets a first character.
    marked = F.concat(F.lit("="), F.col("subscriber"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(marked, F.lit(lg_buckets)))
    return located.groupBy("location").agg(
        estimate.alias("_estimate"), F.count(F.lit(1)).alias("events")
    ).select("location", F.least("_estimate", "events").cast("bigint").alias("subscribers"), "events")


def top_locations(lines: DataFrame, k: int = TOP_K, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` busiest locations with ``rank`` (1 = busiest) and an ``estimate`` of their events.

    One frequent-items sketch per task keeps at most ``tracked`` location
    counters however many cells the feed has.  ``MERGING_TASKS`` tasks merge
    them, and one more task merges what those made, so no task's input grows
    with the number of scan tasks alone.  The error of an estimate is at most
    about ``3.5 / tracked`` of all counted lines (0.035% for 10,000
    counters), and exact while fewer distinct locations than ``tracked``
    are seen.  Ranks follow the estimate, ties by location text.
    """
    located = located_lines(lines).select("location", (F.spark_partition_id() % MERGING_TASKS).alias("_part"))
    sketches = located.groupBy("_part").agg(
        F.expr(f"approx_top_k_accumulate(location, {int(tracked)})").alias("_sketch")
    )
    merged = sketches.agg(F.expr(f"approx_top_k_combine(_sketch, {int(tracked)})").alias("_all"))
    top = merged.select(F.expr(f"approx_top_k_estimate(_all, {int(k)})").alias("_top"))
    items = top.select(F.explode("_top").alias("_item")).select(
        F.col("_item.item").alias("location"), F.col("_item.count").cast("bigint").alias("estimate")
    )
    # At most k rows: ranking them in one task is bounded.
    order = Window.orderBy(F.col("estimate").desc(), F.col("location"))
    return items.select(F.row_number().over(order).cast("int").alias("rank"), "location", "estimate")
