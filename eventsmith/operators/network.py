"""Mobile-network signalling events: derived keys, enrichment and load reports.

Network events carry ``event_id, reason_code, cell_id, event_time`` (UTC
epoch milliseconds), ``user_id_seq, subscriber, srnti, technology`` and
``time_zone``. Redelivered copies share their ``event_id``; reports that
count events count distinct ids so that a copy never counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsmith.functions.scalars import (
    call_id,
    canonical_timezone,
    geo_cell_id,
    millis_to_epoch,
    technology_code,
)
from eventsmith.operators.lookups import CELL_COLUMNS, causes, flatten_cells, sized_broadcast

EVENT_COLUMNS = [
    "event_id",
    "reason_code",
    "cell_id",
    "event_time",
    "user_id_seq",
    "subscriber",
    "srnti",
    "technology",
    "time_zone",
]
ENRICHED_COLUMNS = ["cell_id"] + [c for c in EVENT_COLUMNS if c != "cell_id"] + ["establishcause"] + CELL_COLUMNS[1:]


def event_instant(millis: Column | str = "event_time") -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(F.col(millis) if isinstance(millis, str) else millis)


def enrich_events(events: DataFrame, reasons: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the cause name and the serving cell's controller, position and accuracy.

    ``reasons`` is the cause lookup (``REASON_CODE, REASON_NAME``) and
    ``cells`` the nested cell lookup. Unmatched causes give a null name;
    events with an unknown or null cell, or with no time or subscriber, are
    dropped. Both lookups are broadcast after a size check, so the event
    side is never shuffled and a hot cell cannot skew the join.
    """
    complete = events.filter(F.col("event_time").isNotNull() & F.col("user_id_seq").isNotNull())
    cause = sized_broadcast(causes(reasons))
    located = sized_broadcast(flatten_cells(cells))
    # Column names are case-insensitive, so drop the lookup's key by reference.
    with_cause = complete.join(cause, complete["reason_code"] == cause["REASON_CODE"], "left").drop(
        cause["REASON_CODE"]
    )
    return with_cause.join(located, "cell_id", "inner").select(*ENRICHED_COLUMNS)


def epoch_seconds(events: DataFrame) -> DataFrame:
    return events.select("event_id", "event_time", millis_to_epoch("event_time").alias("epoch_seconds"))


def zone_names(events: DataFrame) -> DataFrame:
    return events.select("event_id", "time_zone", canonical_timezone("time_zone").alias("zone"))


def technology_codes(events: DataFrame) -> DataFrame:
    return events.select("event_id", "technology", technology_code("technology").alias("technology_code"))


def call_ids(events: DataFrame) -> DataFrame:
    return events.select("event_id", "subscriber", "srnti", call_id("subscriber", "srnti").alias("call_id"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event row; redelivered copies are identical rows."""
    return events.select(*EVENT_COLUMNS).distinct()


def events_per_local_day(events: DataFrame) -> DataFrame:
    """Events per canonical reporting zone and local calendar day.

    A zone that cannot end a timestamp text, or holds white space, is not a zone id and gives a null date.
    """
    zoned = events.filter(F.col("event_time").isNotNull()).select(
        canonical_timezone("time_zone").alias("zone"), F.timestamp_millis("event_time").alias("instant")
    )
    known = F.col("zone").rlike(r"\A[!-~]+\z") & F.concat(F.lit("2000-01-01 00:00:00 "), F.col("zone")).try_cast("timestamp").isNotNull()
    local_date = F.when(known, F.to_date(F.from_utc_timestamp("instant", F.col("zone"))))
    return zoned.groupBy("zone", local_date.alias("local_date")).agg(F.count(F.lit(1)).alias("events"))


def cell_hourly_load(events: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", event_instant("event_time")).alias("hour")
    return (
        events.filter(F.col("cell_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("cell_id", hour)
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("user_id_seq").alias("subscribers"),
        )
    )


def technology_mix(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("cell_id").isNotNull())
        .groupBy("cell_id", technology_code("technology").alias("technology_code"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def call_summaries(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("srnti").isNotNull())
        .groupBy(call_id("subscriber", "srnti").alias("call_id"))
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count_distinct("cell_id").alias("cells"),
        )
    )


def subscriber_daily_activity(events: DataFrame) -> DataFrame:
    day = F.to_date(event_instant("event_time")).alias("day")
    return (
        events.filter(F.col("user_id_seq").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id_seq", day)
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("cell_id").alias("cells"),
            F.count_distinct("srnti").alias("calls"),
        )
    )


def events_by_cause(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("establishcause").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id_seq").alias("subscribers"),
    )


def geo_bin_density(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy(geo_cell_id("latitude", "longitude").alias("geo_cell"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("cell_id").alias("cells"))
    )


def cause_technology_cube(enriched: DataFrame) -> DataFrame:
    """Counts per cause and technology with both subtotals and the grand total.

    ``level`` is the grouping id: 0 for both columns, 1 for cause only, 2 for
    technology only and 3 for the total, so real null values stay apart from
    subtotal rows.
    """
    return enriched.cube("establishcause", "technology").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("events"),
    ).select("establishcause", "technology", "level", "events")


def unmatched_reason_codes(events: DataFrame, reasons: DataFrame) -> DataFrame:
    """Reason codes in use that the lookup lacks; counted before the anti-join."""
    per_code = events.groupBy("reason_code").agg(F.count(F.lit(1)).alias("events"))
    known = reasons.select(F.col("REASON_CODE").alias("reason_code"))
    return per_code.join(known, "reason_code", "left_anti")


def unknown_cell_events(events: DataFrame, cells: DataFrame) -> DataFrame:
    known = sized_broadcast(flatten_cells(cells).select("cell_id").distinct())
    null_cell = events.filter(F.col("cell_id").isNull()).select(
        "event_id", "cell_id", F.lit("null_cell").alias("reason")
    )
    unknown = (
        events.filter(F.col("cell_id").isNotNull())
        .join(known, "cell_id", "left_anti")
        .select("event_id", "cell_id", F.lit("unknown_cell").alias("reason"))
    )
    return null_cell.unionByName(unknown)


def subscriber_moves(events: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """Consecutive events of a subscriber in different cells: ``from_cell, from_time, to_cell, to_time``.

    Events are ordered per subscriber by time, id and cell. The order is
    evaluated per (subscriber, ten-minute bucket) so that a very active
    subscriber is spread over many tasks. Only moves and the first and last
    event of each bucket go on; a second pass pairs a bucket's first event with
    the last one before it, over events whose number is bounded by time.
    """
    order = ["event_time", "event_id", "cell_id"]
    tuples = events.select("user_id_seq", *order).distinct()
    keyed = tuples.withColumn("bucket", F.floor(F.col("event_time") / F.lit(bucket_ms)))
    here = F.struct(F.col("cell_id").alias("cell"), F.col("event_time").alias("time"))
    in_bucket = Window.partitionBy("user_id_seq", "bucket").orderBy(*order)
    marked = keyed.select(
        "*", F.lag(here).over(in_bucket).alias("previous"), F.lead("event_id").over(in_bucket).isNull().alias("last")
    )
    edge = F.col("previous").isNull() | F.col("last")
    useful = marked.filter(edge | (F.col("previous.cell") != F.col("cell_id")))
    # Moves inside a bucket need no partner, so they stay apart from the edges.
    across = Window.partitionBy("user_id_seq", F.when(~edge, F.col("bucket"))).orderBy(*order)
    previous = F.coalesce("previous", F.lag(here).over(across))
    return (
        useful.select(previous.alias("from"), here.alias("to"))
        .filter(F.col("from.cell") != F.col("to.cell"))
        .select(
            F.col("from.cell").alias("from_cell"),
            F.col("from.time").alias("from_time"),
            F.col("to.cell").alias("to_cell"),
            F.col("to.time").alias("to_time"),
        )
    )


def cell_handover_pairs(enriched: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """Moves between serving cells, from consecutive located events of a subscriber."""
    return (
        subscriber_moves(enriched, bucket_ms).groupBy("from_cell", "to_cell").agg(F.count(F.lit(1)).alias("handovers"))
    )


def cell_day_kpis(events: DataFrame) -> DataFrame:
    """Per cell and UTC day: events, subscribers, calls, the busiest hour, and subscribers' moves in and out."""
    key = ["cell_id", "day"]
    complete = events.dropna(subset=["cell_id", "event_time", "user_id_seq"])
    day = F.to_date(event_instant()).alias("day")
    hours = (
        complete.groupBy("cell_id", day, F.hour(event_instant()).alias("hour"))
        .agg(F.count_distinct("event_id").alias("events"))
        .groupBy(*key)
        .agg(F.sum("events").alias("events"), F.max(F.struct("events", (-F.col("hour")).alias("earliness"))).alias("busiest"))
    )
    people = complete.groupBy("cell_id", day).agg(
        F.count_distinct("user_id_seq").alias("subscribers"),
        F.count_distinct(call_id("subscriber", "srnti")).alias("calls"),
    )
    ends = F.inline(
        F.array(
            F.struct(F.col("to_cell").alias("cell_id"), F.col("to_time").alias("time"), F.lit(1).alias("into")),
            F.struct(F.col("from_cell").alias("cell_id"), F.col("from_time").alias("time"), F.lit(0).alias("into")),
        )
    )
    moves = (
        subscriber_moves(complete)
        .select(ends)
        .groupBy("cell_id", F.to_date(event_instant("time")).alias("day"))
        .agg(F.sum("into").alias("moves_in"), F.sum(1 - F.col("into")).alias("moves_out"))
    )
    return (
        hours.join(people, key)
        .join(moves, key, "left")
        .select(
            *key,
            "events",
            "subscribers",
            "calls",
            (-F.col("busiest.earliness")).alias("busy_hour"),
            F.col("busiest.events").alias("busy_hour_events"),
            F.coalesce("moves_in", F.lit(0)).cast("bigint").alias("moves_in"),
            F.coalesce("moves_out", F.lit(0)).cast("bigint").alias("moves_out"),
        )
    )
