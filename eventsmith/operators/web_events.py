"""Admission, typing and normalization of ten-field web-analytics lines.

A feed line is ``SITE_ID,USER_ID,URL,TIMESTAMP,WINDOW_SIZE,USER_AGENT,
LANGUAGE,IPADDRESS,TOOL_BEHAV_DATA,CLICKS`` with no quoting. The same
functions serve the streaming job, the backfill and the quality reports, so
that a line is judged identically everywhere. All of it is native Spark
expressions: a filter and one projection, no shuffle and no Python worker.

Lines are judged in this order; the first rule that applies is the reason:

* ``empty``: the line has no characters;
* ``indented``: the first character is a space (a tab is fine);
* ``field_count``: splitting on every comma, after dropping trailing empty
  fields, does not give exactly ten fields;
* ``bad_integer``: the trimmed WINDOW_SIZE or CLICKS is not an ASCII
  integer in signed 32-bit range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsmith.functions.scalars import (
    field_count,
    local_to_epoch,
    split_fields,
    trim_field,
    try_parse_int,
)

# The ten raw fields of a web event line, in line order.
RAW_FIELDS = [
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
INT_FIELDS = ("WINDOW_SIZE", "CLICKS")

# Normalized name of each raw field; TIMESTAMP becomes epoch seconds.
NORMALIZED_NAMES = {
    "SITE_ID": "site_id",
    "USER_ID": "user_id",
    "URL": "url",
    "TIMESTAMP": "time_stamp",
    "WINDOW_SIZE": "window_size",
    "USER_AGENT": "user_agent",
    "LANGUAGE": "language",
    "IPADDRESS": "ipaddress",
    "TOOL_BEHAV_DATA": "tool_behav_data",
    "CLICKS": "clicks",
}
WEB_EVENT_COLUMNS = list(NORMALIZED_NAMES.values())
EVENT_SCHEMA = (
    "site_id STRING, user_id STRING, url STRING, time_stamp INT, window_size INT, "
    "user_agent STRING, language STRING, ipaddress STRING, tool_behav_data STRING, clicks INT"
)

REJECT_REASONS = ("empty", "indented", "field_count", "bad_integer")

_FIELDS = "__fields"


def _field(i: int) -> Column:
    return trim_field(F.get(F.col(_FIELDS), i))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (null for an admitted, well-typed line) and the split fields.

    Input columns are kept. The helper column ``__fields`` holds the raw,
    untrimmed fields; ``typed_lines`` and ``line_rejects`` consume it.
    The reason is computed without the field array (a comma count and
    direct field lookups), so a filter on it that Spark moves below the
    projection does not split every line again.
    """
    text = F.col(value)
    bad_int = F.lit(False)
    for name in INT_FIELDS:
        # Checked only on lines with exactly ten fields, whose first ten fields
        # are the same with or without trailing separators.
        raw = trim_field(F.split_part(text, F.lit(","), F.lit(RAW_FIELDS.index(name) + 1)))
        bad_int = bad_int | try_parse_int(raw).isNull()
    reason = (
        F.when(F.length(text) == 0, F.lit("empty"))
        .when(text.startswith(" "), F.lit("indented"))
        .when(field_count(text) != len(RAW_FIELDS), F.lit("field_count"))
        .when(bad_int, F.lit("bad_integer"))
    )
    return lines.withColumn("reason", reason).withColumn(_FIELDS, split_fields(text))


def admitted(classified: DataFrame) -> DataFrame:
    """Lines that pass the empty, indented and field-count rules."""
    return classified.filter(F.col("reason").isNull() | (F.col("reason") == "bad_integer"))


def raw_columns() -> list[Column]:
    """The ten raw fields as typed columns: trimmed text, INT for the two counts."""
    cols = []
    for i, name in enumerate(RAW_FIELDS):
        c = _field(i)
        if name in INT_FIELDS:
            c = try_parse_int(c)
        cols.append(c.alias(name))
    return cols


def typed_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Admitted lines with good integers, as raw-named typed columns.

    ``keep`` names input columns (for example ``file_name``) to carry along.
    """
    classified = classify_lines(lines, value)
    kept = [F.col(c) for c in (keep or [])]
    return classified.filter(F.col("reason").isNull()).select(*kept, *raw_columns())


def lenient_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every admitted line, header lines included; unreadable integers become null."""
    classified = classify_lines(lines, value)
    kept = [F.col(c) for c in (keep or [])]
    return admitted(classified).select(*kept, *raw_columns())


def line_rejects(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Lines the web jobs do not output, with the first reason that applies."""
    classified = classify_lines(lines, value)
    kept = [F.col(c) for c in (keep or [])]
    return classified.filter(F.col("reason").isNotNull()).select(*kept, F.col(value), F.col("reason"))


def judged_lines(
    lines: DataFrame, tz: str = "UTC", source: str = "site1", value: str = "value", keep: list[str] | None = None
) -> DataFrame:
    """Every line once, for jobs that write events and rejects in one pass.

    Columns: those named in ``keep``, the text of a rejected line (null
    otherwise), its ``reason``, and the ten normalized columns.
    """
    classified = classify_lines(lines, value)
    rejected = F.when(F.col("reason").isNotNull(), F.col(value)).alias(value)
    raw = classified.select(*(keep or []), rejected, "reason", *raw_columns())
    return normalizer_for(source)(raw, tz, extra=[*(keep or []), value, "reason"])


def fail_on_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raise on the first admitted line with a bad integer, as a strict feed demands.

    The check sits in a filter, which Catalyst cannot prune away.
    """
    classified = classify_lines(lines, value)
    strict = F.when(
        F.col("reason") == "bad_integer",
        F.raise_error(F.concat(F.lit("bad integer field in line: "), F.col(value))).cast("boolean"),
    ).otherwise(F.col("reason").isNull())
    return classified.filter(strict).select(*raw_columns())


def normalize_web_events(raw: DataFrame, tz: str = "UTC", extra: list[str] | None = None) -> DataFrame:
    """Rename the raw fields and turn TIMESTAMP into epoch seconds read in ``tz``."""
    cols = [F.col(c) for c in (extra or [])]
    for name in RAW_FIELDS:
        target = NORMALIZED_NAMES[name]
        if name == "TIMESTAMP":
            cols.append(local_to_epoch(F.col(name), tz).alias(target))
        else:
            cols.append(F.col(name).alias(target))
    return raw.select(*cols)


# Normalization per feed name. Only the site1 layout exists.
NORMALIZERS: dict[str, Callable[..., DataFrame]] = {"site1": normalize_web_events}


def normalizer_for(source: str) -> Callable[..., DataFrame]:
    """The normalization of a feed, looked up once before a job starts."""
    try:
        return NORMALIZERS[source]
    except KeyError:
        raise ValueError(f"unknown feed {source!r}; known feeds: {sorted(NORMALIZERS)}") from None


def web_events(
    lines: DataFrame,
    tz: str = "UTC",
    source: str = "site1",
    value: str = "value",
    keep: list[str] | None = None,
    on_error: str = "reject",
) -> DataFrame:
    """Feed lines to normalized web events: admit, type, normalize.

    With ``on_error='reject'`` lines with bad integers are left out (see
    ``line_rejects``); with ``'fail'`` the first one raises.
    """
    normalize = normalizer_for(source)
    if on_error == "fail":
        raw = fail_on_rejects(lines, value)
        keep = None
    elif on_error == "reject":
        raw = typed_lines(lines, value, keep)
    else:
        raise ValueError("on_error must be 'reject' or 'fail'")
    return normalize(raw, tz, extra=keep)
