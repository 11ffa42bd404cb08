"""A daily report per site that each delivery of feed files updates.

An update stores what its events add per site, day and user, then works out
the days that it touched anew from all that is stored for them. Every version
of a day stays; readers take the newest. Repeating an update replaces
what it stored before, so it changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.streaming.batches import append_batch, read_batches, read_or_empty

ADDED = "site_id STRING, day DATE, user_id STRING, events BIGINT, clicks BIGINT, landed_on DATE"
REPORT = "site_id STRING, day DATE, events BIGINT, users BIGINT, clicks BIGINT, revisions BIGINT, last_batch DATE"


def refresh(events: DataFrame, table: str, landed_on: date) -> None:
    """Add the web events of the files that landed on one day to the report in ``table``."""
    spark, batch_id = events.sparkSession, landed_on.toordinal()
    day = F.to_date(F.timestamp_seconds("time_stamp")).alias("day")
    added = (
        events.filter(F.col("time_stamp").isNotNull())
        .groupBy("site_id", day, F.nullif("user_id", F.lit("")).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("clicks").cast("bigint")).alias("clicks"))
        .withColumn("landed_on", F.lit(landed_on))
    )
    append_batch(added, f"{table}/added", batch_id, by_day=True)
    stored = read_batches(spark, f"{table}/added", ADDED)
    touched = stored.filter(F.col("landed_on") == F.lit(landed_on)).select("day").distinct()
    report = (
        stored.join(F.broadcast(touched), "day")
        .groupBy("site_id", "day")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("clicks").alias("clicks"),
            F.count_distinct("landed_on").alias("revisions"),
            F.max("landed_on").alias("last_batch"),
        )
    )
    append_batch(report, f"{table}/report", batch_id, by_day=True)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The report as it stands: per site and day its events, users, clicks, updates and latest delivery."""
    versions = read_or_empty(spark, f"{table}/report/batches", f"{REPORT}, attempt BIGINT")
    newest = versions.groupBy("day").agg(F.max("attempt").alias("attempt"))
    return versions.join(F.broadcast(newest), ["day", "attempt"]).select(
        "site_id", "day", "events", "users", "clicks", "revisions", "last_batch"
    )
