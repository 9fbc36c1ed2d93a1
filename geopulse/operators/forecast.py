"""Next-hour load forecast per location from the hourly history of the feed.

Each location's hourly arrival counts are reduced to two signals:

* ``recent_level``: an exponentially weighted mean of the hourly counts,
  weight ``(1 - alpha) ** age`` for an hour ``age`` hours before the last
  complete hour of the feed, over every hour since the location was first seen
  (hours without lines count as zero);
* ``same_hour_mean``: the mean count at the same hour of day as the target
  hour over the location's history.

The forecast blends them with ``seasonal_weight``.  Both are plain sums
over the hourly table, so the job is two aggregations: lines to
(location, hour) counts, combined inside each task, then hours to one row per
location.  Empty hours never have to be materialised: their zeros only
change the denominators, which have closed forms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators.parsing import located_lines

ALPHA = 0.3
SEASONAL_WEIGHT = 0.5


def hourly_counts(lines: DataFrame, at: str = "received_at") -> DataFrame:
    """Accepted lines per location and arrival hour (``hour`` as epoch hours, ``n``)."""
    located = located_lines(lines).withColumn("hour", F.floor(F.unix_seconds(F.col(at)) / 3600))
    return located.groupBy("location", "hour").agg(F.count(F.lit(1)).alias("n"))


def forecast_next_hour(
    hourly: DataFrame, last_hour: int, alpha: float = ALPHA, seasonal_weight: float = SEASONAL_WEIGHT
) -> DataFrame:
    """One row per location forecasting the hour after ``last_hour`` (epoch hours)."""
    decay = 1.0 - alpha
    target = last_hour + 1
    target_hod = target % 24
    age = F.lit(last_hour) - F.col("hour")
    per_location = hourly.groupBy("location").agg(
        F.min("hour").alias("first_hour"),
        F.sum(F.col("n") * F.pow(F.lit(decay), age)).alias("_weighted"),
        F.sum(F.when(F.col("hour") % 24 == target_hod, F.col("n")).otherwise(0)).alias("_same_hour"),
        F.sum(F.when(F.col("hour") == last_hour, F.col("n")).otherwise(0)).alias("last_hour_count"),
    )
    hours = F.lit(last_hour) - F.col("first_hour") + 1
    # Sum of (1 - alpha) ** d for d in 0 .. hours - 1.
    weight_total = (F.lit(1.0) - F.pow(F.lit(decay), hours)) / F.lit(alpha)
    # Hours h in [first_hour, last_hour] with h % 24 == target_hod.
    first_match = F.col("first_hour") + F.pmod(F.lit(target_hod) - F.col("first_hour"), F.lit(24))
    same_hour_slots = F.when(
        first_match <= last_hour, F.floor((F.lit(last_hour) - first_match) / 24) + 1
    ).otherwise(0)
    level = F.col("_weighted") / weight_total
    same_hour = F.when(same_hour_slots > 0, F.col("_same_hour") / same_hour_slots)
    forecast = F.when(
        same_hour.isNotNull(), F.lit(seasonal_weight) * same_hour + F.lit(1 - seasonal_weight) * level
    ).otherwise(level)
    return per_location.select(
        "location",
        F.timestamp_seconds(F.lit(target * 3600)).alias("forecast_hour"),
        forecast.alias("forecast"),
        level.alias("recent_level"),
        same_hour.alias("same_hour_mean"),
        F.col("last_hour_count").cast("bigint").alias("last_hour_count"),
        hours.cast("bigint").alias("history_hours"),
    )


def hourly_load_forecast(
    lines: DataFrame, alpha: float = ALPHA, seasonal_weight: float = SEASONAL_WEIGHT, last_hour: dt.datetime | None = None
) -> DataFrame:
    """Forecast event counts per location for the hour after the last complete one.

    The hour of the newest arrival is still filling up, so the history ends
    before it (or with ``last_hour``, where given).  Locations first seen after that
    have no row yet; an empty feed gives no rows.
    """
    hourly = hourly_counts(lines)
    if last_hour is None:
        newest = lines.agg(F.floor(F.unix_seconds(F.max("received_at")) / 3600)).first()[0]
        if newest is None:
            return forecast_next_hour(hourly, 0, alpha, seasonal_weight).limit(0)
        anchor = int(newest) - 1
    else:
        anchor = int(last_hour.replace(tzinfo=last_hour.tzinfo or dt.timezone.utc).timestamp() // 3600)
    return forecast_next_hour(hourly.filter(F.col("hour") <= anchor), anchor, alpha, seasonal_weight)
