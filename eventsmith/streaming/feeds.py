"""Structured Streaming jobs over the web feed folder and the network event folder.

The web feed is a folder where text files of feed lines land; the network
feed a folder where Parquet files of events land. Every job keeps a
checkpoint, so a restart reads only files it has not read yet and a run
with nothing new writes nothing.

Counters that must count every line however late it arrives keep no
unbounded state in the stream. Each micro-batch writes its own partial
counts (see ``batches``), and readers sum the partials. This is exact,
restart-safe and needs no watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventsmith.operators.deliveries import csv_outcomes, ingestible
from eventsmith.operators.network import EVENT_COLUMNS, enrich_events
from eventsmith.operators.web_events import EVENT_SCHEMA, WEB_EVENT_COLUMNS, line_rejects, normalizer_for, web_events
from eventsmith.session import require_utc, require_zone
from eventsmith.streaming.batches import append_batch, batch_writer, read_batches, read_or_empty

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

DELIVERY_SCHEMA = "file_path STRING, data_source STRING, content BINARY"

# What the tables that the jobs below write in micro-batches hold.
DATED_EVENTS = f"{EVENT_SCHEMA}, day DATE"
SITE_WINDOWS = "site_id STRING, window_start TIMESTAMP, events BIGINT, clicks BIGINT"
USER_WINDOWS = "site_id STRING, window_start TIMESTAMP, user_id STRING, events BIGINT"
REJECT_COUNTS = "reason STRING, lines BIGINT"
CELL_WINDOWS = "cell_id INT, window_start TIMESTAMP, event_id BIGINT"
INGESTED = f"file_path STRING, record_no INT, reason STRING, {EVENT_SCHEMA}"

NETWORK_EVENT_SCHEMA = (
    "event_id BIGINT, reason_code INT, cell_id INT, event_time BIGINT, user_id_seq BIGINT, "
    "subscriber STRING, srnti INT, technology STRING, time_zone STRING"
)


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, oldest file first: ``value, file_name``.

    Lines end at LF only, so a carriage return stays part of its line.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("file_name"))


def read_network_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Network events from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(NETWORK_EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*EVENT_COLUMNS)


def start_stream(writer: DataStreamWriter, checkpoint: str, trigger_seconds: int, available_now: bool) -> StreamingQuery:
    """Start a query that runs every ``trigger_seconds``, or once over all that is there."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _check_feed(spark: SparkSession, tz: str, source: str) -> None:
    require_utc(spark)
    require_zone(spark, tz)
    normalizer_for(source)


def start_web_feed(
    spark: SparkSession,
    folder: str,
    output_path: str,
    checkpoint: str,
    tz: str = "UTC",
    source: str = "site1",
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every well-formed feed line as a normalized web event to Parquet.

    The feed name and zone, and the session zone, are checked before the
    query starts. The Parquet sink logs its commits, so readers of
    ``output_path`` see each micro-batch exactly once.
    """
    _check_feed(spark, tz, source)
    events = web_events(read_feed_stream(spark, folder, max_files_per_trigger), tz=tz, source=source)
    writer = events.writeStream.format("parquet").option("path", output_path).outputMode("append")
    return start_stream(writer, checkpoint, trigger_seconds, available_now)


def streamed_events(spark: SparkSession, output_path: str) -> DataFrame:
    """Web events that a stream has written to ``output_path``; none before its first micro-batch."""
    return read_or_empty(spark, output_path, EVENT_SCHEMA)


def start_event_compaction(
    spark: SparkSession, events_path: str | list[str], table: str, checkpoint: str
) -> StreamingQuery:
    """Gather the many small files that ``start_web_feed`` appends into few files per event day.

    Streams that share a feed each append to a dataset of their own; give the paths of all,
    the same ones in every run.

    Each run takes the files appended since the last one, writes their events
    to ``table`` and stops. The stream's own dataset is left as it is; its
    old files can go once a run that has read them is over.
    """
    require_utc(spark)
    paths = [events_path] if isinstance(events_path, str) else events_path
    events = reduce(DataFrame.unionByName, [spark.readStream.schema(EVENT_SCHEMA).parquet(path) for path in paths])
    dated = events.withColumn("day", F.to_date(F.timestamp_seconds("time_stamp")))
    writer = dated.writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, table, batch_id, by_day=True))
    return start_stream(writer, checkpoint, 0, available_now=True)


def compacted_events(spark: SparkSession, table: str) -> DataFrame:
    """Web events of ``start_event_compaction`` with their ``day`` (null without a readable time)."""
    return read_batches(spark, table, DATED_EVENTS).select(*WEB_EVENT_COLUMNS, "day")


def start_web_feed_rejects(
    spark: SparkSession,
    folder: str,
    output_path: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
) -> StreamingQuery:
    """Set the feed lines that the web event stream does not output aside, with reasons."""
    require_utc(spark)
    rejects = line_rejects(read_feed_stream(spark, folder), keep=["file_name"])
    writer = rejects.writeStream.format("parquet").option("path", output_path).outputMode("append")
    return start_stream(writer, checkpoint, trigger_seconds, available_now)


def _start_partials(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    step: Callable[[DataFrame], DataFrame],
    trigger_seconds: int,
    available_now: bool,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_writer(table, step))
    return start_stream(writer, checkpoint, trigger_seconds, available_now)


def _window_start(seconds: Column, width: int, back: int = 0) -> Column:
    start = seconds.cast("bigint") - F.pmod(seconds.cast("bigint"), F.lit(width)) - F.lit(back)
    return F.timestamp_seconds(start)


def _site_window_partials(events: DataFrame) -> DataFrame:
    timed = events.filter(F.col("time_stamp").isNotNull())
    return timed.groupBy("site_id", _window_start(F.col("time_stamp"), 300).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("clicks").cast("bigint")).alias("clicks")
    )


def start_site_window_counts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Five-minute tumbling event and click counts per site; late lines count in their window."""
    _check_feed(spark, "UTC", "site1")
    events = web_events(read_feed_stream(spark, folder, max_files_per_trigger))
    return _start_partials(events, table, checkpoint, _site_window_partials, trigger_seconds, available_now)


def site_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current totals of ``start_site_window_counts``."""
    return (
        read_batches(spark, table, SITE_WINDOWS)
        .groupBy("site_id", "window_start")
        .agg(F.sum("events").cast("bigint").alias("events"), F.sum("clicks").cast("bigint").alias("clicks"))
    )


def _sliding_user_partials(events: DataFrame, width: int = 900, slide: int = 300) -> DataFrame:
    active = events.filter(
        F.col("time_stamp").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    )
    starts = F.array(*[_window_start(F.col("time_stamp"), slide, k * slide) for k in range(width // slide)])
    return (
        active.select("site_id", "user_id", F.explode(starts).alias("window_start"))
        .groupBy("site_id", "window_start", "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def start_sliding_active_users(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Active users per site in 15-minute windows sliding every 5 minutes."""
    _check_feed(spark, "UTC", "site1")
    events = web_events(read_feed_stream(spark, folder, max_files_per_trigger))
    return _start_partials(events, table, checkpoint, _sliding_user_partials, trigger_seconds, available_now)


def sliding_active_users(spark: SparkSession, table: str) -> DataFrame:
    """Current totals of ``start_sliding_active_users``."""
    return (
        read_batches(spark, table, USER_WINDOWS)
        .groupBy("site_id", "window_start")
        .agg(F.count_distinct("user_id").alias("users"), F.sum("events").cast("bigint").alias("events"))
    )


def _reject_partials(lines: DataFrame) -> DataFrame:
    return line_rejects(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def start_reject_counts(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running counts of rejected feed lines per reason."""
    lines = read_feed_stream(spark, folder, max_files_per_trigger)
    return _start_partials(lines, table, checkpoint, _reject_partials, trigger_seconds, available_now)


def reject_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, REJECT_COUNTS).groupBy("reason").agg(F.sum("lines").cast("bigint").alias("lines"))


def _cell_window_partials(events: DataFrame) -> DataFrame:
    timed = events.filter(F.col("cell_id").isNotNull() & F.col("event_time").isNotNull())
    hour = F.date_trunc("hour", F.timestamp_millis(F.col("event_time")))
    return timed.select("cell_id", hour.alias("window_start"), "event_id").distinct()


def start_cell_load_windows(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly event counts per cell, each event id counted once however late its copy.

    Each batch keeps its distinct (cell, hour, event id) triples; readers count
    distinct ids, so a copy arriving in a later batch is still counted once.
    """
    require_utc(spark)
    events = read_network_stream(spark, folder, max_files_per_trigger)
    return _start_partials(events, table, checkpoint, _cell_window_partials, trigger_seconds, available_now)


def cell_load_windows(spark: SparkSession, table: str) -> DataFrame:
    return (
        read_batches(spark, table, CELL_WINDOWS)
        .groupBy("cell_id", "window_start")
        .agg(F.count_distinct("event_id").alias("events"))
    )


def event_digest(columns: list[str]) -> Column:
    """SHA-256 of all columns in 32 bytes, nulls kept apart from any text, as a compact dedup key."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def start_dedup_web_events(
    spark: SparkSession,
    folder: str,
    output_path: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each distinct web event once, however far apart its copies arrive.

    The stream's de-duplication state holds a 32-byte digest per distinct
    event rather than the event itself, in a RocksDB store, which holds it on
    disk instead of the heap and survives restarts through the checkpoint.
    Every store has to commit in every micro-batch, whatever it holds. So there is at
    most one for each core, and it commits its changes instead of all its files.
    A restart keeps the number of stores that its checkpoint began with.
    """
    _check_feed(spark, "UTC", "site1")
    events = web_events(read_feed_stream(spark, folder, max_files_per_trigger))
    unique = (
        events.withColumn("event_key", event_digest(WEB_EVENT_COLUMNS))
        .dropDuplicates(["event_key"])
        .select(*WEB_EVENT_COLUMNS)
    )
    writer = unique.writeStream.format("parquet").option("path", output_path).outputMode("append")
    stores = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {STATE_STORE: ROCKSDB, STATE_CHANGELOG: "true", SHUFFLE_PARTITIONS: str(stores)}
    # A query keeps the settings it starts with, so the session gets its own back.
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return start_stream(writer, checkpoint, trigger_seconds, available_now)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_network_enrich(
    spark: SparkSession,
    folder: str,
    reasons: DataFrame,
    cells: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger_seconds: int = 30,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Enrich network events as they land, joined to static cause and cell lookups."""
    require_utc(spark)
    events = read_network_stream(spark, folder, max_files_per_trigger)
    enriched = enrich_events(events, reasons, cells)
    writer = enriched.writeStream.format("parquet").option("path", output_path).outputMode("append")
    return start_stream(writer, checkpoint, trigger_seconds, available_now)


def start_delivery_ingest(
    files: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 30,
) -> StreamingQuery:
    """Turn a stream of header CSV deliveries (``file_path, content``) into web events.

    Each file is decoded once. Its events and the records set aside go to one
    table, which ``ingested_events`` and ``ingest_rejects`` read. By default the
    query takes what is there and stops; a rerun on the same checkpoint takes
    only what has arrived since.
    """
    require_utc(files.sparkSession)
    writer = files.writeStream.foreachBatch(batch_writer(table, csv_outcomes))
    return start_stream(writer, checkpoint, trigger_seconds, available_now)


def ingested_events(spark: SparkSession, table: str) -> DataFrame:
    """Web events of ``start_delivery_ingest``, with the file each came from."""
    return read_batches(spark, table, INGESTED).filter(F.col("reason").isNull()).select("file_path", *WEB_EVENT_COLUMNS)


def ingest_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Files and records that ``start_delivery_ingest`` set aside, with the reason."""
    return read_batches(spark, table, INGESTED).filter(F.col("reason").isNotNull()).select("file_path", "record_no", "reason")


def read_delivery_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries to ingest from a growing table of whole files, whatever their names."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return ingestible(reader.parquet(path)).select("file_path", "content")


def start_drop_folder_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    suffix: str = ".csv.gz",
    available_now: bool = True,
    trigger_seconds: int = 30,
) -> StreamingQuery:
    """Ingest every new ``*<suffix>`` file of a delivery folder (see ``start_delivery_ingest``).

    Only files directly in ``folder`` are read (no subfolders), and only names
    ending in ``suffix``, case-sensitively. Spark hides files whose names start
    with ``.`` or ``_``; deliveries named so must come through a table of files.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .filter(F.col("path").endswith(suffix))
        .select(F.col("path").alias("file_path"), "content")
    )
    return start_delivery_ingest(files, table, checkpoint, available_now, trigger_seconds)
