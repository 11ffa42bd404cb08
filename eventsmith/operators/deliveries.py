"""Bulk page-visit files and operators' drop folders, as DataFrame steps.

Page-visit files are gzipped text whose lines start ``site_id,user_id,url``;
the first three fields are kept exactly as written. Drop-folder deliveries
are gzipped header CSV of web events; their records become normalized web
events with the same typing rules as the line feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsmith.functions.scalars import split_fields, try_parse_int
from eventsmith.operators.web_events import WEB_EVENT_COLUMNS, normalize_web_events, web_events
from eventsmith.sources.files import CSV_FIELDS, gunzip_lines, header_csv_records

VISIT_COLUMNS = ["site_id", "user_id", "url"]


def visit_lines(files: DataFrame) -> DataFrame:
    """Lines of page-visit files with their fields and a reject reason.

    ``reason`` is ``unreadable`` for a file that does not decompress (one row,
    null line number), ``short_line`` for a line with fewer than three fields
    once trailing empty fields are dropped, and null otherwise.
    """
    lines = gunzip_lines(files)
    fields = split_fields(F.col("line"))
    return lines.select(
        "path",
        "line_no",
        fields.alias("fields"),
        F.when(F.col("status") == "unreadable", F.lit("unreadable"))
        .when(F.size(fields) < 3, F.lit("short_line"))
        .alias("reason"),
    )


def page_visits(files: DataFrame) -> DataFrame:
    """Site, user and URL of every line of every readable page-visit file."""
    good = visit_lines(files).filter(F.col("reason").isNull())
    return good.select(*[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(VISIT_COLUMNS)])


def visit_rejects(files: DataFrame) -> DataFrame:
    """Unreadable files and short lines: ``path, line_no, reason``."""
    return visit_lines(files).filter(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def visit_web_events(files: DataFrame, tz: str = "UTC") -> DataFrame:
    """Lines of page-visit files that carry all ten web event fields, as web events."""
    lines = gunzip_lines(files).filter(F.col("status").isNull())
    return web_events(lines, tz=tz, value="line")


def visit_counts(visits: DataFrame) -> DataFrame:
    """Per site and user: visits and distinct URLs, strings taken as written."""
    return visits.groupBy("site_id", "user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("url").alias("urls")
    )


def listed_directly() -> Column:
    """True for an entry lying directly in its delivery folder, with a name not ending in a dot."""
    prefix = F.concat(F.col("data_source"), F.lit("/"))
    name = F.substring(F.col("file_path"), F.length(prefix) + 1, 1 << 30)
    direct = F.col("file_path").startswith(prefix) & ~name.contains("/") & (F.length(name) > 0)
    return direct & ~F.col("file_path").endswith(".")


def folder_inventory(entries: DataFrame) -> DataFrame:
    """Files lying directly in their delivery folder, as the reader lists them.

    ``entries`` has ``file_path, operator, data_source, host, login,
    modified_at, content``. Files in subfolders and names ending in a dot are
    left out; every listed file has status ``New`` and 0 rows.
    """
    return entries.filter(listed_directly()).select(
        F.col("login").alias("user"),
        "host",
        "operator",
        "data_source",
        "file_path",
        F.length("content").cast("bigint").alias("size"),
        F.unix_timestamp("modified_at").cast("int").alias("mtime"),
        F.lit("New").alias("status"),
        F.lit(0).alias("rows"),
    )


def ingestible(entries: DataFrame, suffix: str = ".csv.gz") -> DataFrame:
    """Listed entries whose name ends in ``suffix`` (case matters), with content.

    A filter on the listing rule, not a join with the inventory, so file
    contents are never shuffled.
    """
    return entries.filter(listed_directly() & F.col("file_path").endswith(suffix))


def _reject_reason() -> Column:
    ints_ok = try_parse_int("WINDOW_SIZE").isNotNull() & try_parse_int("CLICKS").isNotNull()
    return F.when(F.col("layout") == "missing_columns", F.lit("missing_columns")).when(~ints_ok, F.lit("bad_integer"))


def csv_outcomes(files: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every record of header CSV files, typed, with the reason why it is set aside, if any.

    Columns: ``file_path, record_no, reason`` and the ten normalized ones. A file
    that cannot be decompressed is one row with reason ``unreadable`` and no
    record number.
    """
    records = header_csv_records(files.select(F.col("file_path").alias("path"), "content"))
    unreadable = F.col("layout") == "unreadable"
    raw = records.filter(unreadable | (F.col("record_no") >= 1)).select(
        F.col("path").alias("file_path"),
        "record_no",
        F.when(unreadable, "unreadable").otherwise(_reject_reason()).alias("reason"),
        *[
            (try_parse_int(name) if name in ("WINDOW_SIZE", "CLICKS") else F.col(name)).alias(name)
            for name in CSV_FIELDS
        ],
    )
    return normalize_web_events(raw, tz, extra=["file_path", "record_no", "reason"])


def csv_events(files: DataFrame, tz: str = "UTC") -> DataFrame:
    """Web events of header CSV files: ``file_path`` and the ten normalized columns."""
    return csv_outcomes(files, tz).filter(F.col("reason").isNull()).select("file_path", *WEB_EVENT_COLUMNS)


def csv_rejects(files: DataFrame) -> DataFrame:
    """Files and records set aside: unreadable, missing a column, or with bad integers."""
    return csv_outcomes(files).filter(F.col("reason").isNotNull()).select("file_path", "record_no", "reason")


def csv_layouts(files: DataFrame) -> DataFrame:
    """Per file: header, layout, data records and records not ingested.

    One aggregation over the parsed records, so each file is decoded once.
    """
    records = header_csv_records(files.select(F.col("file_path").alias("path"), "content"))
    ints_ok = try_parse_int("WINDOW_SIZE").isNotNull() & try_parse_int("CLICKS").isNotNull()
    is_data = F.col("record_no") >= 1
    rejected = is_data & ((F.col("layout") == "missing_columns") | ~ints_ok)
    return records.groupBy(F.col("path").alias("file_path")).agg(
        F.max("header").alias("header"),
        F.max("layout").alias("layout"),
        F.sum(F.when(is_data, 1).otherwise(0)).cast("bigint").alias("records"),
        F.sum(F.when(rejected, 1).otherwise(0)).cast("bigint").alias("rejected"),
    )


def daily_volume(inventory: DataFrame) -> DataFrame:
    """Files and bytes per operator, folder and UTC day of modification."""
    day = F.to_date(F.timestamp_seconds(F.col("mtime"))).alias("day")
    return inventory.groupBy("operator", "data_source", day).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes")
    )


def merge_origins(origins: dict[str, DataFrame]) -> DataFrame:
    """Each distinct web event once, with the number of its copies in each origin (one column for each)."""
    tagged = [
        events.select(*WEB_EVENT_COLUMNS, *[F.lit(int(other == name)).alias(other) for other in origins])
        for name, events in origins.items()
    ]
    copies = [F.sum(name).alias(name) for name in origins]
    return reduce(DataFrame.unionByName, tagged).groupBy(*WEB_EVENT_COLUMNS).agg(*copies)
