"""Gap-based sessionization that stays balanced when one user is very active.

A session of a (site, user) is a run of events whose gaps are at most
``gap`` seconds; a larger gap starts a new session. The obvious plan, one
window over each user's events, sends all events of a user to one task, and
one automated user can hold a large share of a feed.

Here the ordered pass runs per (site, user, time bucket) instead. It cuts
each bucket into *fragments*: runs with no gap above ``gap``. Fragments are
then stitched per user in a second, much smaller ordered pass, since a
fragment can only continue the session of the fragment just before it. A
user has at most one fragment per bucket plus one per session, so the
stitching pass is bounded by the time span, not by the number of events.
The bucket width trades one against the other: the default of ten minutes
keeps even a user with a third of all events to small ordered tasks, while
a month of history gives at most about 4,500 fragments per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER_KEY = ["site_id", "user_id"]


def sessionizable(events: DataFrame) -> DataFrame:
    """Events that take part in sessions: a non-empty user and a readable time."""
    return events.filter(
        F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("time_stamp").isNotNull()
    )


def _fragments(
    events: DataFrame, gap: int, bucket_seconds: int, traits: dict[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The marked events and their stitched fragments; ``traits`` are further aggregates for each fragment."""
    bucket = F.floor(F.col("time_stamp") / F.lit(bucket_seconds))
    keyed = events.select(*USER_KEY, "time_stamp", "url", "clicks", bucket.alias("bucket"))
    w = Window.partitionBy(*USER_KEY, "bucket").orderBy("time_stamp", "url")
    prev_ts = F.lag("time_stamp").over(w)
    starts = (prev_ts.isNull() | (F.col("time_stamp").cast("bigint") - prev_ts.cast("bigint") > F.lit(gap))).cast("int")
    marked = keyed.withColumn("new_fragment", starts).withColumn("prev_url", F.lag("url").over(w))
    marked = marked.withColumn(
        "fragment", F.sum("new_fragment").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    order = F.struct("time_stamp", "url")
    fragments = marked.groupBy(*USER_KEY, "bucket", "fragment").agg(
        F.min("time_stamp").alias("start"),
        F.max("time_stamp").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        F.min(order).getField("url").alias("first_url"),
        F.max(order).getField("url").alias("last_url"),
        *[trait.alias(name) for name, trait in (traits or {}).items()],
    )
    wf = Window.partitionBy(*USER_KEY).orderBy("bucket", "fragment")
    prev_end = F.lag("end").over(wf)
    continues = prev_end.isNotNull() & (F.col("start").cast("bigint") - prev_end.cast("bigint") <= F.lit(gap))
    stitched = fragments.withColumn("continues", continues).withColumn("prev_last_url", F.lag("last_url").over(wf))
    stitched = stitched.withColumn(
        "session",
        F.sum((~F.col("continues")).cast("int")).over(wf.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return marked, stitched


def sessionize(events: DataFrame, gap: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """One row per session: site_id, user_id, session_start, session_end, events, clicks."""
    _, stitched = _fragments(sessionizable(events), gap, bucket_seconds)
    return stitched.groupBy(*USER_KEY, "session").agg(
        F.min("start").cast("int").alias("session_start"),
        F.max("end").cast("int").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    ).drop("session")


def join_pieces(pieces: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions from pieces that were cut separately and may overlap (same columns as ``sessionize``)."""
    by_start = Window.partitionBy(*USER_KEY).orderBy("session_start", "session_end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.col("session_end").cast("bigint")).over(before)
    starts = reached.isNull() | (F.col("session_start") - reached > gap)
    return (
        pieces.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*USER_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("clicks").alias("clicks"),
        )
        .drop("session")
    )


def session_transitions(events: DataFrame, gap: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """URL moves between consecutive events of a session, counted per site.

    Within a session events are ordered by time, then URL. Moves inside a
    fragment come from the ordered pass; a move across fragments joins the
    last URL of one fragment to the first URL of the next one it continues.
    """
    marked, stitched = _fragments(sessionizable(events), gap, bucket_seconds)
    inner = marked.filter(F.col("new_fragment") == 0).select(
        "site_id", F.col("prev_url").alias("from_url"), F.col("url").alias("to_url")
    )
    across = stitched.filter(F.col("continues")).select(
        "site_id", F.col("prev_last_url").alias("from_url"), F.col("first_url").alias("to_url")
    )
    return (
        inner.unionByName(across)
        .groupBy("site_id", "from_url", "to_url")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """Per site: sessions, mean events and duration per session, bounce rate."""
    return sessions.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("events").cast("double")).alias("avg_events"),
        F.avg(F.col("session_end").cast("double") - F.col("session_start").cast("double")).alias("avg_duration_s"),
        F.avg(F.when(F.col("events") == 1, 1.0).otherwise(0.0)).alias("bounce_rate"),
    )


def campaign(url: Column) -> Column:
    """The ``utm_campaign`` of a URL's query as written, or null if it has none or an empty one."""
    before_hash = F.substring_index(url, "#", 1)
    query = F.when(before_hash.contains("?"), F.regexp_replace(before_hash, r"^[^?]*\?", "&"))
    return F.nullif(F.regexp_extract(query, "&utm_campaign=([^&]*)", 1), F.lit(""))


def is_checkout(url: Column) -> Column:
    """Whether the URL's path contains ``/checkout/``."""
    return F.regexp_extract(url, "^[^?#]*", 0).contains("/checkout/")


def campaign_conversions(events: DataFrame, gap: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Sessions, users and checkouts per site and marketing campaign.

    A session belongs to its earliest campaign (the least name if several share
    that second), or to none (null), and is converted if it reaches a URL whose
    path contains ``/checkout/``.
    """
    url = F.col("url")
    named = F.when(campaign(url).isNotNull(), F.struct("time_stamp", campaign(url).alias("campaign")))
    _, fragments = _fragments(
        sessionizable(events), gap, bucket_seconds, {"first_campaign": F.min(named), "converted": F.max(is_checkout(url))}
    )
    sessions = fragments.groupBy(*USER_KEY, "session").agg(
        F.min("first_campaign")["campaign"].alias("campaign"), F.max("converted").cast("int").alias("converted")
    )
    return sessions.groupBy("site_id", "campaign", "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("converted").alias("converted")
    ).groupBy("site_id", "campaign").agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("users"), F.sum("converted").alias("converted")
    )


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """Most sessions of a site open at the same second of each UTC day, and the first such second.

    A session is open from its first to its last second. Openings and closings
    are added up per second, so a day of any site has at most one row for each
    of its seconds to order, and only the balance of each day is carried on.
    """
    day_s = 86_400
    start, end = F.col("session_start").cast("bigint"), F.col("session_end").cast("bigint")

    def change(second: Column, by: int) -> Column:
        return F.struct(second.alias("second"), F.lit(by).alias("change"))

    # Each day of a session needs a row, even if nothing changes on it.
    midnights = F.transform(F.sequence(F.floor(start / day_s), F.floor(end / day_s)), lambda day: change(day * day_s, 0))
    turns = F.array(change(start, 1), change(end + 1, -1))
    changes = (
        sessions.select("site_id", F.explode(F.concat(turns, midnights)).alias("at"))
        .groupBy("site_id", "at.second")
        .agg(F.sum("at.change").alias("change"))
        .withColumn("day", F.floor(F.col("second") / day_s))
    )
    in_day = Window.partitionBy("site_id", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (
        changes.withColumn("open", F.sum("change").over(in_day))
        .groupBy("site_id", "day")
        .agg(F.max(F.struct("open", (-F.col("second")).alias("back"))).alias("peak"), F.sum("change").alias("balance"))
    )
    earlier = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("peak.open") + F.coalesce(F.sum("balance").over(earlier), F.lit(0))
    day = F.date_from_unix_date(F.col("day").cast("int"))
    peak_time = (-F.col("peak.back")).cast("int")
    return peaks.select("site_id", day.alias("day"), most.alias("sessions"), peak_time.alias("peak_time")).filter("sessions > 0")
