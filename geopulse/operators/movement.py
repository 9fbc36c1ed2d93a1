"""Who is where: moves between cells, and the customers, residents and revenue of each cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.cells import cell_events
from geopulse.functions.typed import clean, to_local_time
from geopulse.session import stored

CELL = ("latitude", "longitude")


def subscriber_steps(events: DataFrame) -> DataFrame:
    """Consecutive events of each subscriber: ``subscriber``, and ``old`` and ``new`` with time, line and cell.

    ``events`` has ``subscriber, at, line_id, latitude, longitude``; equal times go by ``line_id``.  The events are
    sorted in ranges of about equal size, and a busy subscriber fills several.  Each range is walked on its own.
    Then the last event of a range is tied to the subscriber's first one in the next, so no task
    ever holds all events of a subscriber.
    """
    order = ["subscriber", "at", "line_id"]
    ranges = stored(events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "movement-ranges")
    event = F.struct("at", "line_id", *CELL)
    walk = Window.partitionBy("subscriber", "range").orderBy("at", "line_id")
    inside = ranges.select("subscriber", F.lag(event).over(walk).alias("old"), event.alias("new"))
    # One row for each subscriber and range.
    ends = ranges.groupBy("subscriber", "range").agg(F.min(event).alias("new"), F.max(event).alias("last"))
    across = ends.select(
        "subscriber", F.lag("last").over(Window.partitionBy("subscriber").orderBy("range")).alias("old"), "new"
    )
    return inside.unionByName(across).where("old IS NOT NULL")


def cell_moves(lines: DataFrame) -> DataFrame:
    """How often subscribers go from one cell to another, how many do, and the mean time between the two events.

    Lines without a valid position, time or subscriber (empty or ``nan``) play no part, nor does the order of arrival.
    """
    events = cell_events(lines, "line_id").where("subscriber NOT IN ('', 'nan') AND at IS NOT NULL")
    steps = subscriber_steps(events).select(
        "subscriber",
        *[F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("old", "from"), ("new", "to")) for c in CELL],
        (F.col("new.at").cast("decimal(20,0)") - F.col("old.at")).alias("seconds"),
    )
    pair = [f"{name}_{c}" for name in ("from", "to") for c in CELL]
    moved = steps.where("from_latitude <> to_latitude OR from_longitude <> to_longitude")
    each = moved.groupBy(*pair, "subscriber").agg(F.count(F.lit(1)).alias("moves"), F.sum("seconds").alias("seconds"))
    return each.groupBy(*pair).agg(
        F.sum("moves").alias("moves"),
        F.count(F.lit(1)).alias("subscribers"),
        (F.sum("seconds").cast("double") / F.sum("moves")).alias("mean_seconds"),
    )


def cell_audience(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct customers seen at each cell by the sex and age that their profiles state.

    Repeats are removed on both sides before they meet, so each customer is counted once
    for a cell and a stated pair, and a busy customer brings one row for each of their cells.
    """
    seen = cell_events(lines).select("subscriber", *CELL).distinct()
    stated = profiles.where("subscriber IS NOT NULL").select("subscriber", "sex", "age").distinct()
    return seen.join(stated, "subscriber").groupBy(*CELL, "sex", "age").agg(F.count(F.lit(1)).alias("customers"))


def cell_residents(lines: DataFrame) -> DataFrame:
    """Estimate who lives at a cell: ``residents``, and ``visitors`` who only stay there, from where people are at night.

    Lines from 22:00 to 06:00 local time count, and an evening belongs to the next morning's night.  A subscriber lives where
    they are on the most nights; tied cells share them equally.
    """
    local = to_local_time(L.field_text("value", L.EVENT_FIELDS.index("local_time")))
    events = cell_events(lines.withColumn("local_time", local), "local_time").where("subscriber NOT IN ('', 'nan')")
    nights = (
        events.where("hour(local_time) >= 22 OR hour(local_time) < 6")
        .select("subscriber", *CELL, F.to_date(F.col("local_time") - F.expr("INTERVAL 6 HOURS")).alias("night")).distinct()
        .groupBy("subscriber", *CELL).agg(F.count(F.lit(1)).alias("nights"))
    )
    ties = nights.groupBy("subscriber", "nights").agg(F.count(F.lit(1)).alias("cells"))
    homes = ties.groupBy("subscriber").agg(F.max("nights").alias("most"), F.max_by("cells", "nights").alias("cells"))
    at_home = F.col("nights") == F.col("most")
    return nights.join(homes, "subscriber").groupBy(*CELL).agg(
        F.coalesce(F.sum(F.when(at_home, 1 / F.col("cells"))), F.lit(0.0)).alias("residents"),
        F.count_if(~at_home).alias("visitors"),
    )


def cell_revenue(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Spread each customer's revenue over the cells they use, by their share of lines there.

    A customer's revenue is the mean of the different numbers that their profiles state; customers without one are left out.
    """
    number = clean("arpu").try_cast("decimal(38,10)")
    stated = profiles.select("subscriber", number.alias("stated")).dropna().distinct()
    revenue = stated.groupBy("subscriber").agg((F.sum("stated").cast("double") / F.count(F.lit(1))).alias("own"))
    used = cell_events(lines).groupBy("subscriber", *CELL).agg(F.count(F.lit(1)).alias("lines"))
    whole = used.groupBy("subscriber").agg(F.sum("lines").alias("all_lines")).join(revenue, "subscriber")
    parts = used.join(whole, "subscriber").withColumn("part", F.col("own") * F.col("lines") / F.col("all_lines"))
    return parts.groupBy(*CELL).agg(F.sum("part").alias("revenue"), F.count(F.lit(1)).alias("subscribers"))
