"""Jobs over delivered files: bulk page-visit files and the operators' drop folders.

The tables ``visit_files`` (``path, modified_at, content``) and
``drop_files`` (``file_path, operator, data_source, host, login,
modified_at, content``) hold whole files as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.operators import deliveries
from eventsmith.operators.web_events import EVENT_SCHEMA, WEB_EVENT_COLUMNS, web_events
from eventsmith.streaming import feeds
from eventsmith.tables import (
    DROP_FILES,
    KEPT,
    VISIT_FILES,
    WEB_LINES,
    load,
    load_feed,
    new_output_path,
    read_outcome,
    table_path,
    write_by_day,
    write_by_outcome,
)


def _visit_files(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, VISIT_FILES).select("path", "content")


def _drop_entries(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, DROP_FILES)


def visit_etl(files: DataFrame, output_path: str) -> None:
    """Gunzip every page-visit file once and write site, user and URL per line.

    The output path must not exist. Unreadable files and short lines are set
    aside in the same dataset; ``visits_of`` reads the visits.
    """
    lines = deliveries.visit_lines(files)
    visits = [F.get("fields", i).alias(name) for i, name in enumerate(deliveries.VISIT_COLUMNS)]
    write_by_outcome(lines.select("path", "line_no", "reason", *visits), output_path)


def visits_of(spark: SparkSession, output_path: str) -> DataFrame:
    return read_outcome(spark, output_path, KEPT, "site_id STRING, user_id STRING, url STRING")


def visit_batch_etl(spark: SparkSession, root: str) -> DataFrame:
    out = new_output_path(spark, "visit_batch_etl")
    visit_etl(_visit_files(spark, root), out)
    return visits_of(spark, out)


def visit_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Bulk page-visit lines that carry the full ten fields, written as web events."""
    out = new_output_path(spark, "visit_web_events")
    deliveries.visit_web_events(_visit_files(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def visit_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.visit_rejects(_visit_files(spark, root))


def visit_counts_per_site_user(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.visit_counts(deliveries.page_visits(_visit_files(spark, root)))


def drop_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.folder_inventory(_drop_entries(spark, root))


def drop_folder_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One pass over the drop folders: every listed ``.csv.gz`` file as web events.

    The pass is a stream that stops when it has read everything; one that
    is started again on the same checkpoint reads only new deliveries.
    """
    out = new_output_path(spark, "drop_folder_ingest")
    # A pattern, as a stream takes a table that is a single file only by a pattern.
    files = feeds.read_delivery_table(spark, table_path(root, f"{{{DROP_FILES}}}"))
    feeds.start_delivery_ingest(files, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return feeds.ingested_events(spark, f"{out}/table")


def web_event_store(spark: SparkSession, root: str) -> DataFrame:
    """Web events of the feed, the drop folders and the bulk files: each once, with its origins.

    Written by day; events without a readable time are kept under a null day.
    """
    origins = {
        "feed_copies": web_events(load_feed(spark, root, WEB_LINES)),
        "drop_copies": deliveries.csv_events(deliveries.ingestible(_drop_entries(spark, root))),
        "bulk_copies": deliveries.visit_web_events(_visit_files(spark, root)),
    }
    out = new_output_path(spark, "web_event_store")
    write_by_day(deliveries.merge_origins(origins), out)
    schema = ", ".join([EVENT_SCHEMA, "day DATE", *[f"{name} BIGINT" for name in origins]])
    return spark.read.schema(schema).parquet(out).select(*WEB_EVENT_COLUMNS, "day", *origins)


def drop_file_layouts(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.csv_layouts(deliveries.ingestible(_drop_entries(spark, root)))


def drop_folder_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.daily_volume(deliveries.folder_inventory(_drop_entries(spark, root)))


def drop_folder_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the ingest sets aside, with the reason: missing columns or bad integers."""
    return deliveries.csv_rejects(deliveries.ingestible(_drop_entries(spark, root)))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return. Tests compare each job with it.
DROP_FOLDER_INVENTORY_SQL = """
SELECT login AS "user", host, operator, data_source, file_path, CAST(octet_length(content) AS BIGINT) AS size,
       CAST(epoch(modified_at) AS INTEGER) AS mtime, 'New' AS status, 0 AS "rows"
FROM drop_files
WHERE starts_with(file_path, data_source || '/')
  AND length(file_path) > length(data_source) + 1
  AND strpos(substr(file_path, length(data_source) + 2), '/') = 0
  AND NOT ends_with(file_path, '.')
"""

DROP_FOLDER_DAILY_VOLUME_SQL = (
    "WITH inv AS ("
    + DROP_FOLDER_INVENTORY_SQL
    + """)
SELECT operator, data_source, CAST(make_timestamp(CAST(mtime AS BIGINT) * 1000000) AS DATE) AS day,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes
FROM inv GROUP BY ALL
"""
)
