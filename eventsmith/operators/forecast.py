"""Next-day hourly traffic forecast per site.

The forecast for each hour of the next day is the mean event count of the
same UTC hour over all days since the site's first event, days without events
counting as zero: a seasonal-mean model that captures the daily cycle of
each site. Everything runs over the (site, day, hour) counts in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per site, UTC day and hour of day."""
    instant = F.timestamp_seconds(F.col("time_stamp"))
    return (
        events.filter(F.col("time_stamp").isNotNull())
        .groupBy("site_id", F.to_date(instant).alias("day"), F.hour(instant).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def forecast_next_day(events: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``site_id, forecast_hour, events_forecast`` for the 24 hours after the as-of day.

    The as-of day is ``as_of`` for every site when given, so a past day can
    be held out and compared; otherwise it is each site's last day with
    events, found by a window over that site's (day, hour) counts, which
    are bounded by the length of the history.
    """
    counts = hourly_counts(events)
    if as_of is not None:
        counts = counts.withColumn("as_of", F.lit(as_of))
    else:
        counts = counts.withColumn("as_of", F.max("day").over(Window.partitionBy("site_id")))
    history = counts.filter(F.col("day") <= F.col("as_of"))
    per_hour = history.groupBy("site_id", "as_of", "hour_of_day").agg(F.sum("events").alias("total"))
    sites = history.groupBy("site_id", "as_of").agg((F.datediff("as_of", F.min("day")) + 1).alias("days"))
    grid = sites.select("site_id", "as_of", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    start = F.to_timestamp(F.date_add(F.col("as_of"), 1))
    return grid.join(per_hour, ["site_id", "as_of", "hour_of_day"], "left").select(
        "site_id",
        (start + F.make_interval(hours=F.col("hour_of_day"))).alias("forecast_hour"),
        (F.coalesce(F.col("total"), F.lit(0)) / F.col("days")).alias("events_forecast"),
    )
