"""Whole-file sources: gzip text files and gzipped header CSV deliveries.

Spark picks a codec by file extension and silently returns garbage for gzip
data under another name, and its CSV reader binds columns by position. The
feeds here need gzip whatever the name and binding by each file's own
header, so these sources take a DataFrame of whole files (``path`` and
``content``, the shape of Spark's ``binaryFile`` source) and decode each file
in an Arrow-batched step on the executors. Files are spread over tasks by the
scan; nothing is shuffled and no file passes through the driver. Output is
yielded in bounded batches, so a large file never becomes one huge row.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.workers import ship_package

BATCH_ROWS = 8192

LINES_SCHEMA = "path STRING, line_no INT, line STRING, status STRING"


def scan_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """One row per file of ``folder``: ``path, modificationTime, length, content``.

    Files are split over tasks by Spark's file-scan partitioning
    (``spark.sql.files.maxPartitionBytes``); selecting only metadata columns
    never reads file contents.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def _gzip_is_complete(data: bytes) -> bool:
    """True when ``data`` is one or more complete gzip members.

    Output is inflated in bounded chunks and thrown away, so the check needs
    little memory however well the file compresses.
    """
    if not data:
        return False
    rest = data
    while rest:
        inflater = zlib.decompressobj(wbits=31)
        pending = rest
        try:
            while not inflater.eof:
                chunk = inflater.decompress(pending, 1 << 20)
                pending = inflater.unconsumed_tail
                if not chunk and not pending and not inflater.eof:
                    return False
        except zlib.error:
            return False
        rest = inflater.unused_data
        if rest and not rest.strip(b"\x00"):
            return True
    return True


def _gunzip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {"path": [], "line_no": [], "line": [], "status": []}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [("path", pa.string()), ("line_no", pa.int32()), ("line", pa.string()), ("status", pa.string())]
            ),
        )
        for values in out.values():
            values.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = contents[i].as_py() or b""
            if not _gzip_is_complete(data):
                out["path"].append(path)
                out["line_no"].append(None)
                out["line"].append(None)
                out["status"].append("unreadable")
                continue
            text = io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(data)), encoding="utf-8", errors="replace")
            for n, line in enumerate(text, start=1):
                out["path"].append(path)
                out["line_no"].append(n)
                out["line"].append(line[:-1] if line.endswith("\n") else line)
                out["status"].append(None)
                if len(out["path"]) >= BATCH_ROWS:
                    yield flush()
        if out["path"]:
            yield flush()
    if out["path"]:
        yield flush()


def gunzip_lines(files: DataFrame) -> DataFrame:
    """Lines of gzip files whatever their names: ``path, line_no, line, status``.

    Each file is checked to decompress completely before any of its lines
    is emitted. A file that is not gzip, or is cut short, yields one row with
    ``status='unreadable'`` and no lines. Text is UTF-8, split at LF, CR or
    CRLF; line numbers start at 1.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_gunzip_lines, LINES_SCHEMA)


# The ten raw fields a header CSV delivery must name, in their usual order.
CSV_FIELDS = [
    "SITE_ID",
    "USER_ID",
    "URL",
    "TIMESTAMP",
    "WINDOW_SIZE",
    "USER_AGENT",
    "LANGUAGE",
    "IPADDRESS",
    "TOOL_BEHAV_DATA",
    "CLICKS",
]

RECORDS_SCHEMA = (
    "path STRING, record_no INT, header STRING, layout STRING, "
    + ", ".join(f"{name} STRING" for name in CSV_FIELDS)
)


def header_layout(header: list[str], expected: list[str] = CSV_FIELDS) -> str:
    """Classify a header: missing_columns, extra_columns, reordered or standard."""
    if any(name not in header for name in expected):
        return "missing_columns"
    if any(name not in expected for name in header):
        return "extra_columns"
    if header != expected:
        return "reordered"
    return "standard"


def _csv_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "record_no", "header", "layout", *CSV_FIELDS]
    schema = pa.schema(
        [("path", pa.string()), ("record_no", pa.int32()), ("header", pa.string()), ("layout", pa.string())]
        + [(name, pa.string()) for name in CSV_FIELDS]
    )
    out: dict[str, list] = {name: [] for name in names}
    csv.field_size_limit(sys.maxsize)

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(out, schema=schema)
        for values in out.values():
            values.clear()
        return batch

    def emit(path, record_no, header, layout, values):
        out["path"].append(path)
        out["record_no"].append(record_no)
        out["header"].append(header)
        out["layout"].append(layout)
        for name, value in zip(CSV_FIELDS, values):
            out[name].append(value)

    empty = [None] * len(CSV_FIELDS)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = contents[i].as_py() or b""
            if not _gzip_is_complete(data):
                emit(path, None, None, "unreadable", empty)
                continue
            text = io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(data)), encoding="utf-8", errors="replace", newline="")
            records = (r for r in csv.reader(text) if r)
            header = next(records, None)
            if header is None:
                emit(path, None, None, "empty", empty)
                continue
            layout = header_layout(header)
            joined = ",".join(header)
            positions = [header.index(name) if name in header else None for name in CSV_FIELDS]
            emit(path, 0, joined, layout, empty)
            for n, record in enumerate(records, start=1):
                values = [
                    (record[p] if p < len(record) else None) if p is not None else None for p in positions
                ]
                emit(path, n, joined, layout, values)
                if len(out["path"]) >= BATCH_ROWS:
                    yield flush()
        if out["path"]:
            yield flush()
    if out["path"]:
        yield flush()


def header_csv_records(files: DataFrame) -> DataFrame:
    """Records of gzipped RFC 4180 CSV files, bound by each file's own header.

    Output: ``path, record_no, header, layout`` and the ten raw fields as
    text, kept exactly as written. Record 0 is the header itself; data
    records count from 1, blank lines skipped. A file lacking one of the ten
    names has layout ``missing_columns`` and null fields; an undecodable file
    yields one row with layout ``unreadable``. Fields may be of any length, and
    bytes that are not UTF-8 become replacement characters.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_csv_records, RECORDS_SCHEMA)


def list_folder(
    spark: SparkSession, folder: str, operator: str, data_source: str, host: str, user: str
) -> DataFrame:
    """A delivery folder as inventory rows, reading file metadata only.

    Lists files directly in ``folder`` (Spark's listing already leaves out
    directories and names starting with ``_`` or ``.``), drops names ending
    in a dot, and adds the delivery's origin, status ``New`` and 0 rows.
    Only ``path``, ``length`` and ``modificationTime`` are selected, so no
    file content is read.
    """
    files = scan_files(spark, folder).select("path", "length", "modificationTime")
    return files.filter(~F.col("path").endswith(".")).select(
        F.lit(user).alias("user"),
        F.lit(host).alias("host"),
        F.lit(operator).alias("operator"),
        F.lit(data_source).alias("data_source"),
        F.col("path").alias("file_path"),
        F.col("length").cast("bigint").alias("size"),
        F.unix_timestamp("modificationTime").cast("int").alias("mtime"),
        F.lit("New").alias("status"),
        F.lit(0).alias("rows"),
    )


def files_to_rows(files: DataFrame, parse, schema: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Turn each file into any number of rows with a caller's parser.

    ``parse(path, content)`` returns an iterable of tuples matching
    ``schema`` (without the leading ``path`` column, which is added). Files
    are parsed on executors and rows are handed back in batches of at most
    ``batch_rows``, so a large file never becomes one huge batch.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    full = files.sparkSession.createDataFrame([], f"path STRING, {schema}").schema
    arrow_schema = to_arrow_schema(full)
    names = full.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple] = []
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                for row in parse(path, contents[i].as_py() or b""):
                    buffer.append((path, *row))
                    if len(buffer) >= batch_rows:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in buffer], schema=arrow_schema)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in buffer], schema=arrow_schema)

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(run, f"path STRING, {schema}")
