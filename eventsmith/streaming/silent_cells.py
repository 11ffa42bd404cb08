"""Alerts for busy radio cells that have stopped sending, raised while events arrive.

Each micro-batch adds its events to a table by day, then looks at the last few days
for cells that are silent now and writes an alert for each. Events that come late can
end a silence, or show that there was none, so the whole record of silences is worked out from
the stored events when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsmith.operators.silence import silences
from eventsmith.session import require_utc
from eventsmith.streaming.batches import append_batch, read_batches
from eventsmith.streaming.feeds import start_stream

STORED = "cell_id INT, event_time BIGINT, event_id BIGINT, day DATE"
ALERTS = "cell_id INT, silent_from BIGINT, silent_to BIGINT, events_before BIGINT, raised_at BIGINT"
#: An alert is raised for cells that fell silent in this many days before the latest event.
WATCHED_DAYS = 2


def start_silence_alerts(
    events: DataFrame, table: str, checkpoint: str, trigger_seconds: int = 30, available_now: bool = False
) -> StreamingQuery:
    """Store a stream of network events and raise alerts for cells that are silent after each micro-batch."""
    require_utc(events.sparkSession)

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.select("cell_id", "event_time", "event_id").dropna(subset=["cell_id", "event_time"]).distinct()
        append_batch(known.withColumn("day", F.to_date(F.timestamp_millis("event_time"))), f"{table}/events", batch_id, by_day=True)
        stored = read_batches(spark, f"{table}/events", STORED)
        today = stored.agg(F.max("day")).first()[0]
        # The busy time before a silence may begin a day earlier.
        recent = stored.filter(F.col("day") >= F.date_sub(F.lit(today), WATCHED_DAYS + 1))
        now = recent.agg(F.max("event_time").alias("raised_at"))
        append_batch(silences(recent).filter("silent_to IS NULL").join(F.broadcast(now)), f"{table}/alerts", batch_id)

    return start_stream(events.writeStream.foreachBatch(watch), checkpoint, trigger_seconds, available_now)


def raised_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Every alert as it was raised, at the latest event time then known: ``raised_at``."""
    return read_batches(spark, f"{table}/alerts", ALERTS)


def silent_cells(spark: SparkSession, table: str) -> DataFrame:
    """All silences by what is known now, corrected for events that came late."""
    return silences(read_batches(spark, f"{table}/events", STORED))
