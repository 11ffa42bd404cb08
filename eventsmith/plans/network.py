"""Network event jobs: derived keys, enrichment with the cause and cell lookups, reports.

Each public function with the signature ``(spark, root)`` reads the tables
``network_events``, ``reason_codes`` and ``cell_sites`` under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsmith.functions.scalars import composite_cell_id, geo_cell_id, try_parse_int
from eventsmith.operators import network
from eventsmith.operators.layout import write_tiles
from eventsmith.operators.lookups import cell_rejects, duplicate_keys, flatten_cells
from eventsmith.operators.neighbours import nearest_cells
from eventsmith.tables import CELL_SITES, NETWORK_EVENTS, REASON_CODES, load, new_output_path


def _events(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, NETWORK_EVENTS)


def _reasons(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, REASON_CODES)


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CELL_SITES)


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return network.enrich_events(_events(spark, root), _reasons(spark, root), _cells(spark, root))


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = new_output_path(spark, job)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cell_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Located cells as a flat reference table, written as Parquet."""
    return _write_and_read(spark, flatten_cells(_cells(spark, root)), "cell_dimension")


def network_enrich_batch(spark: SparkSession, root: str) -> DataFrame:
    """Events with cause name and serving-cell position, written as Parquet."""
    return _write_and_read(spark, enriched(spark, root), "network_enrich_batch")


def network_event_layout(spark: SparkSession, root: str) -> DataFrame:
    """Enriched events stored in tiles of time and place, with the ``file`` in the dataset that holds each."""
    events, out = enriched(spark, root), new_output_path(spark, "network_event_layout")
    write_tiles(events, ["event_time", "latitude", "longitude"], out)
    stored = spark.read.schema(events.schema).parquet(out)
    return stored.select(*events.columns, F.regexp_extract(F.col("_metadata.file_path"), "[^/]*/[^/]*$", 0).alias("file"))


def network_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, redelivered copies removed, written as Parquet."""
    return _write_and_read(spark, network.dedup_events(_events(spark, root)), "network_event_dedup")


def event_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    return network.epoch_seconds(_events(spark, root))


def event_zone_names(spark: SparkSession, root: str) -> DataFrame:
    return network.zone_names(_events(spark, root))


def event_technology_codes(spark: SparkSession, root: str) -> DataFrame:
    return network.technology_codes(_events(spark, root))


def event_call_ids(spark: SparkSession, root: str) -> DataFrame:
    return network.call_ids(_events(spark, root))


def cell_geo_bins(spark: SparkSession, root: str) -> DataFrame:
    cells = flatten_cells(_cells(spark, root))
    return cells.select("cell_id", "latitude", "longitude", geo_cell_id("latitude", "longitude").alias("geo_cell"))


def cell_neighbour_list(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other cells of each located cell."""
    return nearest_cells(flatten_cells(_cells(spark, root)))


def cell_composite_ids(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells(spark, root).select(try_parse_int("cellId").alias("cell_id"), "rncId")
    return cells.filter(F.col("cell_id").isNotNull()).select(
        "cell_id", "rncId", composite_cell_id("rncId", "cell_id").alias("composite_cell_id")
    )


def events_local_day(spark: SparkSession, root: str) -> DataFrame:
    return network.events_per_local_day(_events(spark, root))


def events_by_cause(spark: SparkSession, root: str) -> DataFrame:
    return network.events_by_cause(enriched(spark, root))


def cell_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    return network.cell_hourly_load(_events(spark, root))


def geo_bin_event_density(spark: SparkSession, root: str) -> DataFrame:
    return network.geo_bin_density(enriched(spark, root))


def technology_mix_per_cell(spark: SparkSession, root: str) -> DataFrame:
    return network.technology_mix(_events(spark, root))


def cell_handover_pairs(spark: SparkSession, root: str) -> DataFrame:
    return network.cell_handover_pairs(enriched(spark, root))


def cell_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance of each cell, written as Parquet partitioned by day."""
    out = new_output_path(spark, "cell_day_kpis")
    kpis = network.cell_day_kpis(_events(spark, root))
    kpis.hint("rebalance", "day").write.partitionBy("day").parquet(out)
    return spark.read.schema(kpis.schema).parquet(out).select(*kpis.columns)


def call_summaries(spark: SparkSession, root: str) -> DataFrame:
    return network.call_summaries(_events(spark, root))


def cause_technology_cube(spark: SparkSession, root: str) -> DataFrame:
    return network.cause_technology_cube(enriched(spark, root))


def subscriber_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return network.subscriber_daily_activity(_events(spark, root))


def unmatched_reason_codes(spark: SparkSession, root: str) -> DataFrame:
    return network.unmatched_reason_codes(_events(spark, root), _reasons(spark, root))


def unknown_cell_events(spark: SparkSession, root: str) -> DataFrame:
    return network.unknown_cell_events(_events(spark, root), _cells(spark, root))


def duplicate_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(_reasons(spark, root), _cells(spark, root))


def cell_reference_rejects(spark: SparkSession, root: str) -> DataFrame:
    return cell_rejects(_cells(spark, root))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return. Tests compare each job with it.
CELL_DIMENSION_SQL = r"""
WITH c AS (
  SELECT rncId,
    CASE WHEN regexp_full_match(cellId, '[+-]?[0-9]+') THEN TRY_CAST(cellId AS INTEGER) END AS cell_id,
    CASE WHEN regexp_full_match(trueServingCoverageArea.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(trueServingCoverageArea.longitude AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trueServingCoverageArea.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(trueServingCoverageArea.latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trueServingCoverageArea.semimajor, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(trueServingCoverageArea.semimajor AS DOUBLE) END AS accuracy
  FROM cell_sites
)
SELECT cell_id, rncId, longitude, latitude, accuracy FROM c
WHERE cell_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

NETWORK_ENRICH_BATCH_SQL = (
    "WITH cells AS ("
    + CELL_DIMENSION_SQL
    + r""")
SELECT e.cell_id, e.event_id, e.reason_code, e.event_time, e.user_id_seq, e.subscriber, e.srnti,
       e.technology, e.time_zone, r.REASON_NAME AS establishcause, c.rncId, c.longitude, c.latitude, c.accuracy
FROM network_events e
LEFT JOIN reason_codes r ON e.reason_code = r.REASON_CODE
JOIN cells c ON c.cell_id = e.cell_id
WHERE e.event_time IS NOT NULL AND e.user_id_seq IS NOT NULL
"""
)

CELL_HOURLY_LOAD_SQL = r"""
SELECT cell_id, date_trunc('hour', make_timestamp(event_time * 1000)) AS hour,
       count(DISTINCT event_id) AS events, count(DISTINCT user_id_seq) AS subscribers
FROM network_events WHERE cell_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

CAUSE_TECHNOLOGY_CUBE_SQL = (
    "WITH enriched AS ("
    + NETWORK_ENRICH_BATCH_SQL
    + r""")
SELECT establishcause, technology, CAST(grouping(establishcause, technology) AS INTEGER) AS level,
       count(*) AS events
FROM enriched GROUP BY CUBE (establishcause, technology)
"""
)

UNKNOWN_CELL_EVENTS_SQL = (
    "WITH cells AS ("
    + CELL_DIMENSION_SQL
    + r""")
SELECT event_id, cell_id, 'null_cell' AS reason FROM network_events WHERE cell_id IS NULL
UNION ALL
SELECT event_id, cell_id, 'unknown_cell' FROM network_events e
WHERE cell_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = e.cell_id)
"""
)

_ENRICHED_ROWS = "(" + NETWORK_ENRICH_BATCH_SQL + ")"

EVENT_EPOCH_SECONDS_SQL = """
SELECT event_id, event_time,
       CAST(((trunc(event_time / 1000) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
         AS epoch_seconds
FROM network_events
"""

EVENT_TECHNOLOGY_CODES_SQL = """
SELECT event_id, technology,
       CASE technology WHEN 'LUCENT_LTE' THEN 3 WHEN 'LUCENT_3G1X' THEN 4 WHEN 'SAMSUNG_3G1X' THEN 4
                       WHEN 'LUCENT_EVDO' THEN 5 ELSE -1 END AS technology_code
FROM network_events
"""

EVENT_ZONE_NAMES_SQL = """
SELECT event_id, time_zone,
       CASE WHEN time_zone IN ('EDT', 'EST') THEN 'America/New_York' ELSE time_zone END AS zone
FROM network_events
"""

EVENTS_BY_CAUSE_SQL = f"""
SELECT establishcause, count(*) AS events, count(DISTINCT user_id_seq) AS subscribers
FROM {_ENRICHED_ROWS} GROUP BY ALL
"""

TECHNOLOGY_MIX_PER_CELL_SQL = """
SELECT cell_id, CASE technology WHEN 'LUCENT_LTE' THEN 3 WHEN 'LUCENT_3G1X' THEN 4 WHEN 'SAMSUNG_3G1X' THEN 4
                                WHEN 'LUCENT_EVDO' THEN 5 ELSE -1 END AS technology_code, count(*) AS events
FROM network_events WHERE cell_id IS NOT NULL GROUP BY ALL
"""

SUBSCRIBER_DAILY_ACTIVITY_SQL = """
SELECT user_id_seq, CAST(make_timestamp(event_time * 1000) AS DATE) AS day,
       count(DISTINCT event_id) AS events, count(DISTINCT cell_id) AS cells, count(DISTINCT srnti) AS calls
FROM network_events WHERE user_id_seq IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

NETWORK_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM network_events"

UNMATCHED_REASON_CODES_SQL = """
SELECT reason_code, count(*) AS events FROM network_events e
WHERE NOT EXISTS (SELECT 1 FROM reason_codes r WHERE r.REASON_CODE = e.reason_code)
GROUP BY reason_code
"""

DUPLICATE_LOOKUP_KEYS_SQL = (
    "WITH cells AS ("
    + CELL_DIMENSION_SQL
    + """)
SELECT 'reason_codes' AS lookup, CAST(REASON_CODE AS BIGINT) AS key_value, count(*) AS copies
FROM reason_codes GROUP BY REASON_CODE HAVING count(*) >= 2
UNION ALL
SELECT 'cell_sites', CAST(cell_id AS BIGINT), count(*) FROM cells GROUP BY cell_id HAVING count(*) >= 2
"""
)

CELL_COMPOSITE_IDS_SQL = """
WITH c AS (
  SELECT CASE WHEN regexp_full_match(cellId, '[+-]?[0-9]+') THEN TRY_CAST(cellId AS INTEGER) END AS cell_id, rncId
  FROM cell_sites
)
SELECT cell_id, rncId,
       CAST((((rncId % 65536 + 65536) % 65536) * 65536 + cell_id + 2147483648) % 4294967296 - 2147483648 AS INTEGER)
         AS composite_cell_id
FROM c WHERE cell_id IS NOT NULL
"""

CALL_SUMMARIES_SQL = """
WITH c AS (
  SELECT *, CAST(((('0x' || substr(md5(coalesce(subscriber, 'null') || CAST(srnti AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT
                   + 9223372036854775808) % 18446744073709551616) - 9223372036854775808 AS BIGINT) AS call_id
  FROM network_events WHERE srnti IS NOT NULL
)
SELECT call_id, count(DISTINCT event_id) AS events, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT cell_id) AS cells
FROM c GROUP BY call_id
"""

CELL_GEO_BINS_SQL = (
    "WITH cells AS ("
    + CELL_DIMENSION_SQL
    + """), b AS (
  SELECT cell_id, latitude, longitude,
         CAST(trunc(CASE WHEN isnan(latitude) THEN 0.0 ELSE latitude END * 100.0) AS BIGINT) AS lat_bin,
         CAST(trunc(CASE WHEN isnan(longitude) THEN 0.0 ELSE longitude END * 100.0) AS BIGINT) AS lng_bin
  FROM cells
), p AS (SELECT *, (((lat_bin * 65536 + (lng_bin & 65535)) % 4294967296) + 4294967296) % 4294967296 AS u FROM b)
SELECT cell_id, latitude, longitude,
       CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS geo_cell
FROM p
"""
)

CELL_REFERENCE_REJECTS_SQL = r"""
WITH c AS (
  SELECT cellId, rncId,
    CASE WHEN regexp_full_match(cellId, '[+-]?[0-9]+') THEN TRY_CAST(cellId AS INTEGER) END AS cell_id,
    CASE WHEN regexp_full_match(trueServingCoverageArea.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(trueServingCoverageArea.longitude AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trueServingCoverageArea.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(trueServingCoverageArea.latitude AS DOUBLE) END AS latitude
  FROM cell_sites
)
SELECT cellId, rncId,
       CASE WHEN cell_id IS NULL THEN 'bad_id' WHEN latitude IS NULL THEN 'no_latitude' ELSE 'no_longitude' END AS reason
FROM c WHERE cell_id IS NULL OR latitude IS NULL OR longitude IS NULL
"""

CELL_DAY_KPIS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, cell_id, event_time, user_id_seq, coalesce(subscriber, 'null') || CAST(srnti AS VARCHAR) AS call,
         make_timestamp(event_time * 1000) AS instant
  FROM network_events WHERE cell_id IS NOT NULL AND event_time IS NOT NULL AND user_id_seq IS NOT NULL
),
o AS (
  SELECT *, CAST(instant AS DATE) AS day, lag(cell_id) OVER w AS previous, lead(cell_id) OVER w AS next
  FROM e WINDOW w AS (PARTITION BY user_id_seq ORDER BY event_time, event_id)
),
h AS (SELECT cell_id, day, hour(instant) AS hour, count(*) AS n FROM o GROUP BY ALL),
b AS (
  SELECT cell_id, day, arg_max(hour, (n, -hour)) AS busy_hour, max(n) AS busy_hour_events FROM h GROUP BY cell_id, day
)
SELECT cell_id, day, count(*) AS events, count(DISTINCT user_id_seq) AS subscribers, count(DISTINCT call) AS calls,
       CAST(any_value(busy_hour) AS INTEGER) AS busy_hour, any_value(busy_hour_events) AS busy_hour_events,
       count(*) FILTER (WHERE previous <> cell_id) AS moves_in, count(*) FILTER (WHERE next <> cell_id) AS moves_out
FROM o JOIN b USING (cell_id, day) GROUP BY cell_id, day
"""
