"""Reports over normalized web events and over the raw feed lines.

Events have the normalized columns (``site_id, user_id, url, time_stamp,
window_size, user_agent, language, ipaddress, tool_behav_data, clicks``).
Strings are compared exactly: no case folding, trimming or decoding beyond
what ingestion did. Every report is a grouped aggregation with map-side
partial aggregation, so a hot site or user is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsmith.functions.scalars import local_to_epoch, trim_field
from eventsmith.operators.web_events import RAW_FIELDS, classify_lines


def _instant(seconds: str = "time_stamp") -> Column:
    return F.timestamp_seconds(F.col(seconds))


def _known_user() -> Column:
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def _timed(events: DataFrame) -> DataFrame:
    return events.filter(F.col("time_stamp").isNotNull())


def site_hourly_activity(events: DataFrame) -> DataFrame:
    return (
        _timed(events)
        .groupBy("site_id", F.date_trunc("hour", _instant()).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(F.when(_known_user(), F.col("user_id"))).alias("users"),
            F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        )
    )


def site_daily_unique_users(events: DataFrame) -> DataFrame:
    return (
        _timed(events)
        .filter(_known_user())
        .groupBy("site_id", F.to_date(_instant()).alias("day"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def top_urls_per_site(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed URLs of each site, ties broken by URL.

    The rank filter lets Spark cut each site to ``k`` candidates per task
    before the shuffle to the per-site ranking, so a site with many URLs
    does not gather them all in one task.
    """
    counts = events.groupBy("site_id", "url").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("site_id").orderBy(F.col("events").desc(), F.col("url").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site_id", F.col("rank").cast("int").alias("rank"), "url", "events")
    )


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per site and day, users seen for the first time and users seen before.

    Events are reduced to one row per active user-day first; the window over
    a user's days is bounded by the number of days in the feed.
    """
    days = (
        _timed(events)
        .filter(_known_user())
        .select("site_id", "user_id", F.to_date(_instant()).alias("day"))
        .distinct()
    )
    first = F.min("day").over(Window.partitionBy("site_id", "user_id"))
    is_new = F.col("day") == F.col("first_day")
    return (
        days.withColumn("first_day", first)
        .groupBy("site_id", "day")
        .agg(
            F.sum(F.when(is_new, 1).otherwise(0)).cast("bigint").alias("new_users"),
            F.sum(F.when(is_new, 0).otherwise(1)).cast("bigint").alias("returning_users"),
        )
    )


def language_share_per_site(events: DataFrame) -> DataFrame:
    counts = events.groupBy("site_id", "language").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("site_id"))
    return counts.withColumn("share", F.col("events") / total)


def ip_user_fanout(events: DataFrame) -> DataFrame:
    """Events, users and sites per address, counted in steps so that no row is multiplied for the distinct counts."""
    user = F.when(_known_user(), F.col("user_id")).alias("user")
    return (
        events.groupBy("ipaddress", "site_id", user)
        .agg(F.count(F.lit(1)).alias("events"))
        .groupBy("ipaddress", "site_id")
        .agg(F.sum("events").alias("events"), F.count("user").alias("users"))
        .groupBy("ipaddress")
        .agg(F.sum("events").alias("events"), F.sum("users").alias("users"), F.count("site_id").alias("sites"))
    )


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Per site and week: users first seen then, and how many of them are active each later week."""
    week = F.to_date(F.date_trunc("week", _instant())).alias("week")
    weeks = _timed(events).filter(_known_user()).select("site_id", "user_id", week).distinct()
    first = F.min("week").over(Window.partitionBy("site_id", "user_id"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("site_id", "cohort_week", later)
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Every user of a cohort is active in its first week.
    size = F.max("users").over(Window.partitionBy("site_id", "cohort_week"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("users") / F.col("cohort_size"))


def traffic_anomalies(events: DataFrame, factor: float = 5.0) -> DataFrame:
    """Hours in which a site had far more or fewer events than is usual at that hour of the day.

    ``usual`` is the median over all days, and ``spread`` the median distance from it; neither is
    moved by a few odd days. An hour stands out if it is more than ``factor`` spreads (of one event
    at least) away. Hours without events, between a site's first and last, count as 0.
    """
    hour_s = 3600
    hour = F.floor(F.col("time_stamp") / hour_s)
    busy = _timed(events).groupBy("site_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    # One row for each site and hour from here on, however many events there are.
    spans = busy.groupBy("site_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = spans.select("site_id", F.explode(F.sequence("first", "last")).alias("hour"))
    counted = hours.join(busy, ["site_id", "hour"], "left").fillna(0, "events")
    same_hour = Window.partitionBy("site_id", F.pmod("hour", F.lit(24)))
    rated = counted.withColumn("usual", F.median("events").over(same_hour))
    rated = rated.withColumn("spread", F.median(F.abs(F.col("events") - F.col("usual"))).over(same_hour))
    odd = rated.filter(F.abs(F.col("events") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0)))
    return odd.select("site_id", F.timestamp_seconds(F.col("hour") * hour_s).alias("hour"), "events", "usual", "spread")


def user_first_last_seen(events: DataFrame) -> DataFrame:
    return (
        events.filter(_known_user())
        .groupBy("site_id", "user_id")
        .agg(
            F.min("time_stamp").alias("first_seen"),
            F.max("time_stamp").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("url").alias("urls"),
        )
    )


def site_day_hour_rollup(events: DataFrame) -> DataFrame:
    """Events and clicks over site, day and hour of day, with subtotals and a total."""
    return (
        _timed(events)
        .select(
            "site_id",
            F.to_date(_instant()).alias("day"),
            F.hour(_instant()).cast("int").alias("hour_of_day"),
            "clicks",
        )
        .rollup("site_id", "day", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("clicks").cast("bigint")).alias("clicks"))
    )


def dedup_web_events(events: DataFrame) -> DataFrame:
    """Distinct events over all ten columns; nulls compare equal."""
    return events.distinct()


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Raw line values delivered two or more times, with copies and files."""
    return (
        lines.filter(F.length("value") > 0)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def feed_file_quality(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per feed file: lines, accepted events, rejects per reason, accepted without time."""
    classified = classify_lines(lines)
    ts_field = trim_field(F.get(F.col("__fields"), RAW_FIELDS.index("TIMESTAMP")))
    accepted = F.col("reason").isNull()
    null_time = accepted & local_to_epoch(ts_field, tz).isNull()

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(accepted).alias("accepted"),
        count_if(F.col("reason") == "empty").alias("empty"),
        count_if(F.col("reason") == "indented").alias("indented"),
        count_if(F.col("reason") == "field_count").alias("field_count"),
        count_if(F.col("reason") == "bad_integer").alias("bad_integer"),
        count_if(null_time).alias("null_time"),
    )


def late_lines(events_with_landing: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per feed file: accepted timed events, how many arrived late, worst lateness.

    Input is web events carrying ``file_name`` and ``landed_at``.
    """
    # Landing times may be wall-clock timestamps; in a UTC session they name the same instant.
    landed = F.col("landed_at").cast("timestamp")
    lateness = F.unix_timestamp(landed) - F.col("time_stamp").cast("bigint")
    return (
        _timed(events_with_landing)
        .select("file_name", landed.alias("landed_at"), lateness.alias("lateness"))
        .groupBy("file_name")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("accepted"),
            F.sum(F.when(F.col("lateness") > late_after_s, 1).otherwise(0)).cast("bigint").alias("late"),
            F.max("lateness").cast("bigint").alias("max_lateness_s"),
        )
    )
