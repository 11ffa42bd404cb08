"""Matching two deliveries of the same web events while both arrive.

The feed and the drop folders bring many events twice, and copies may be days
apart. A join of two streams would need a bound on that, or keep every event in its
state. Here each stream notes by itself when its events arrived, one row for each
distinct event of a micro-batch, and readers bring the notes of both together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsmith.operators.deliveries import csv_events
from eventsmith.operators.web_events import EVENT_SCHEMA, WEB_EVENT_COLUMNS, web_events
from eventsmith.session import require_utc
from eventsmith.streaming.batches import batch_writer, merge_batches, read_batches
from eventsmith.streaming.feeds import start_stream

ARRIVALS = f"{EVENT_SCHEMA}, arrived_at TIMESTAMP"


def _first_arrivals(events: DataFrame) -> DataFrame:
    return events.groupBy(*WEB_EVENT_COLUMNS).agg(F.min("arrived_at").alias("arrived_at"))


def start_feed_arrivals(
    lines: DataFrame, table: str, checkpoint: str, trigger_seconds: int = 30, available_now: bool = False
) -> StreamingQuery:
    """Note when each web event of the feed arrived. ``lines`` streams ``value`` and ``landed_at``."""
    require_utc(lines.sparkSession)
    events = web_events(lines, keep=["landed_at"]).withColumn("arrived_at", F.col("landed_at").cast("timestamp"))
    writer = events.writeStream.foreachBatch(batch_writer(table, _first_arrivals))
    return start_stream(writer, checkpoint, trigger_seconds, available_now)


def start_drop_arrivals(
    files: DataFrame, table: str, checkpoint: str, trigger_seconds: int = 30, available_now: bool = False
) -> StreamingQuery:
    """Note when each web event of the drop folders arrived. ``files`` streams ``file_path, content, modified_at``."""
    require_utc(files.sparkSession)

    def arrivals(batch: DataFrame) -> DataFrame:
        times = batch.select("file_path", F.col("modified_at").cast("timestamp").alias("arrived_at"))
        return _first_arrivals(csv_events(batch).join(times, "file_path"))

    return start_stream(files.writeStream.foreachBatch(batch_writer(table, arrivals)), checkpoint, trigger_seconds, available_now)


def merge_arrivals(spark: SparkSession, table: str) -> None:
    """Fold the notes of all micro-batches so far into one for each event."""
    merge_batches(spark, table, _first_arrivals)


def matched_deliveries(spark: SparkSession, feed_table: str, drop_table: str) -> DataFrame:
    """Each distinct event once, with its first arrival in the feed and in the drop folders.

    ``feed_at`` or ``drop_at`` is null while that side has not delivered the event.
    """
    none = F.lit(None).cast("timestamp")
    feed = read_batches(spark, feed_table, ARRIVALS).select("*", none.alias("drop_at")).withColumnRenamed("arrived_at", "feed_at")
    drop = read_batches(spark, drop_table, ARRIVALS).select("*", none.alias("feed_at")).withColumnRenamed("arrived_at", "drop_at")
    return feed.unionByName(drop).groupBy(*WEB_EVENT_COLUMNS).agg(F.min("feed_at").alias("feed_at"), F.min("drop_at").alias("drop_at"))
