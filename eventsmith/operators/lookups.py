"""Reference lookups: the cause table and the cell table, and how to join them.

The cause lookup arrives as CSV with a header (``REASON_CODE``,
``REASON_NAME``); the cell lookup as nested JSON Lines (``cellId``,
``rncId``, ``trueServingCoverageArea.{longitude,latitude,semimajor}``).
Neither is de-duplicated: a repeated key multiplies the events it matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.functions.scalars import try_parse_int, try_parse_number

CELL_COLUMNS = ["cell_id", "rncId", "longitude", "latitude", "accuracy"]

# Lookups at or below this many rows are broadcast; larger ones are
# shuffle-joined, with adaptive execution splitting skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000


def read_reason_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cause lookup from CSV with a header and inferred types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_cell_json(spark: SparkSession, path: str) -> DataFrame:
    """The nested cell lookup from JSON Lines."""
    schema = (
        "cellId STRING, rncId BIGINT, "
        "trueServingCoverageArea STRUCT<longitude: STRING, latitude: STRING, semimajor: STRING>"
    )
    return spark.read.schema(schema).json(path)


def _cell_fields(cells: DataFrame) -> DataFrame:
    area = F.col("trueServingCoverageArea")
    return cells.select(
        F.col("cellId"),
        F.col("rncId"),
        try_parse_int(F.col("cellId")).alias("cell_id"),
        try_parse_number(area.getField("longitude")).alias("longitude"),
        try_parse_number(area.getField("latitude")).alias("latitude"),
        try_parse_number(area.getField("semimajor")).alias("accuracy"),
    )


def flatten_cells(cells: DataFrame) -> DataFrame:
    """Located cells: integer id, controller, coordinates and accuracy.

    A row is kept when its id is a 32-bit decimal integer and both
    coordinates read as numbers (NaN counts as a number). Accuracy may be null.
    """
    flat = _cell_fields(cells)
    located = F.col("cell_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return flat.filter(located).select(*CELL_COLUMNS)


def cell_rejects(cells: DataFrame) -> DataFrame:
    """Cell rows that ``flatten_cells`` leaves out, with the first reason."""
    flat = _cell_fields(cells)
    reason = (
        F.when(F.col("cell_id").isNull(), F.lit("bad_id"))
        .when(F.col("latitude").isNull(), F.lit("no_latitude"))
        .when(F.col("longitude").isNull(), F.lit("no_longitude"))
    )
    return flat.select("cellId", "rncId", reason.alias("reason")).filter(F.col("reason").isNotNull())


def causes(reasons: DataFrame) -> DataFrame:
    """The cause lookup as ``REASON_CODE, establishcause``."""
    return reasons.select(F.col("REASON_CODE"), F.col("REASON_NAME").alias("establishcause"))


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup for broadcast only after counting that it is small enough.

    The count is one pass over the lookup, never over the events. A lookup
    over the bound is returned unmarked and joined by shuffle instead.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def duplicate_keys(reasons: DataFrame, cells: DataFrame) -> DataFrame:
    """Lookup keys that occur two or more times, per lookup."""
    by_reason = (
        reasons.groupBy(F.col("REASON_CODE").cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit("reason_codes").alias("lookup"), "key_value", "copies")
    )
    by_cell = (
        flatten_cells(cells)
        .groupBy(F.col("cell_id").cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit("cell_sites").alias("lookup"), "key_value", "copies")
    )
    return by_reason.unionByName(by_cell).filter(F.col("copies") >= 2)
