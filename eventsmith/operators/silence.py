"""Busy radio cells that stop sending events.

A gap of several hours between two events of a cell shows in its hourly totals:
it lies between the last event of one hour and the first of the next hour with any.
So events are first reduced to one row for each cell and hour, and only those
rows are ordered. How busy a cell was in the day before a silence comes from the same
totals, and from the events of the one hour in which that day begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def silences(events: DataFrame, quiet_hours: int = 6, busy_hours: int = 24, least_events: int = 10) -> DataFrame:
    """When a cell fell silent for more than ``quiet_hours`` after a busy time, and when it was back.

    ``events`` has ``cell_id``, ``event_id`` and ``event_time`` in UTC milliseconds; rows without a
    cell or time are left out, and copies of an event count once. ``events_before`` counts the
    cell's events in the ``busy_hours`` up to ``silent_from``, which must be ``least_events`` or more.
    ``silent_to`` is null for a cell that has not sent since, once other cells are so far ahead.
    """
    hour = F.floor(F.col("event_time") / HOUR_MS)
    known = events.select("cell_id", "event_time", "event_id").dropna(subset=["cell_id", "event_time"])
    known = known.dropDuplicates(["event_id"]).withColumn("hour", hour)
    hours = known.groupBy("cell_id", "hour").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events")
    )
    by_hour = Window.partitionBy("cell_id").orderBy("hour")
    quiet_ms, busy_ms = quiet_hours * HOUR_MS, busy_hours * HOUR_MS
    # The hour in which the busy time begins is counted event by event; the full hours after it lie in this range.
    full_hours = by_hour.rangeBetween(1 - busy_hours, 0)
    latest = hours.agg(F.max("last").alias("latest"))
    gaps = (
        hours.withColumn("silent_to", F.lead("first").over(by_hour))
        .withColumn("full_events", F.sum("events").over(full_hours))
        .join(F.broadcast(latest))
        .filter(F.coalesce("silent_to", "latest") - F.col("last") > quiet_ms)
        .select("cell_id", F.col("last").alias("silent_from"), "silent_to", "full_events", (F.col("hour") - busy_hours).alias("hour"))
    )
    begun = gaps.join(known.select("cell_id", "hour", "event_time"), ["cell_id", "hour"], "left")
    in_time = F.when(F.col("event_time") > F.col("silent_from") - busy_ms, 1).otherwise(0)
    counted = begun.groupBy("cell_id", "silent_from", "silent_to", "full_events").agg(F.sum(in_time).alias("partly"))
    before = (F.col("full_events") + F.col("partly")).alias("events_before")
    return counted.select("cell_id", "silent_from", "silent_to", before).filter(F.col("events_before") >= least_events)
