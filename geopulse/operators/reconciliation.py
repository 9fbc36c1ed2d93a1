"""Compare what a feed delivered with the extract it was drawn from."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.cells import event_seconds
from geopulse.functions.typed import clean
from geopulse.operators.parsing import parse_enriched


def _named(rows: DataFrame, key: str) -> DataFrame:
    """Rows with the event that they name: ``subscriber`` in capitals and ``unix_time``, both null if they name none."""
    subscriber: Column = F.translate(clean("subscriber"), ascii_lowercase, ascii_uppercase)
    second = event_seconds(F.col("unix_time"))
    valid = ~subscriber.isin("", "NAN") & second.isNotNull()
    return rows.select(
        F.col(key).alias("row_id"), F.when(valid, subscriber).alias("subscriber"), F.when(valid, second).alias("unix_time")
    )


def reconcile_feed(lines: DataFrame, extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each event stands in the extract and in the feed, and the rows that name no event.

    The second table has ``side`` (``extract`` or ``feed``) and ``row_id``.  Lines with too few fields are in neither.
    Both sides are counted by the same aggregation, so an event that one side repeats without end stays one row.
    """
    feed = _named(parse_enriched(lines).select("line_id", "subscriber", "unix_time"), "line_id")
    sides = _named(extract, "row_no").withColumn("side", F.lit("extract")).unionByName(feed.withColumn("side", F.lit("feed")))
    counts = sides.where("subscriber IS NOT NULL").groupBy("subscriber", "unix_time").agg(
        F.count_if(F.col("side") == "extract").alias("extract_rows"), F.count_if(F.col("side") == "feed").alias("feed_lines")
    )
    return counts, sides.where("subscriber IS NULL").select("side", "row_id")
