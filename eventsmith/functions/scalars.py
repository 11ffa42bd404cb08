"""Column functions shared by the batch and streaming jobs.

Every function here takes and returns a ``Column`` and compiles to native
Spark expressions, so it runs inside whole-stage codegen with no Python
worker. The rules follow JVM semantics (32-bit wrap-around, ``String.split``
and ``String.trim``) and give the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by JVM String.trim: U+0000 through U+0020.
JVM_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# ASCII integer text: optional sign, ASCII digits only, nothing around it.
INT_TEXT = r"^[+-]?[0-9]+\z"

# Decimal number text: optional sign, digits with optional fraction or a
# bare fraction, optional exponent; or the literal NaN.
NUMBER_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"

# Wall-clock time text: a date, optionally followed by a space or T, a time,
# an optional fraction and an optional offset of its own.
TIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Zone abbreviations that are mapped to a zone id; all else passes unchanged.
ZONE_ALIASES = {"EDT": "America/New_York", "EST": "America/New_York"}

# Vendor technology names and their radio technology codes; all else is -1.
TECHNOLOGY_CODES = {
    "LUCENT_LTE": 3,
    "LUCENT_3G1X": 4,
    "SAMSUNG_3G1X": 4,
    "LUCENT_EVDO": 5,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap32(c: Column | str) -> Column:
    """Narrow a BIGINT to a signed 32-bit INT with two's-complement wrap."""
    as_long = _col(c).cast("bigint")
    return F.shiftright(F.shiftleft(as_long, 32), 32).cast("int")


def drop_trailing_separators(c: Column | str, sep: str = ",") -> Column:
    """The text without separators at its end: what trailing empty fields leave."""
    return F.rtrim(_col(c), F.lit(sep))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every separator, ignoring quotes, and drop trailing empty fields."""
    return F.split(drop_trailing_separators(c, sep), sep, -1)


def field_count(c: Column | str, sep: str = ",") -> Column:
    """Number of fields ``split_fields`` gives, counted without building the array.

    Separators left once trailing ones are dropped, plus one: the length
    without trailing separators minus the length without any separator.
    """
    text = _col(c)
    without_any = F.length(F.replace(text, F.lit(sep), F.lit("")))
    return F.length(drop_trailing_separators(text, sep)) - without_any + F.lit(1)


def nth_field(c: Column | str, n: int, sep: str = ",") -> Column:
    """The ``n``-th field (1-based) of ``split_fields``, without building the array."""
    return F.split_part(drop_trailing_separators(c, sep), F.lit(sep), F.lit(n))


def trim_field(c: Column | str) -> Column:
    """Strip U+0000 to U+0020 from both ends, as JVM ``String.trim`` does."""
    return F.btrim(_col(c), F.lit(JVM_TRIM_CHARS))


def is_int_text(c: Column | str) -> Column:
    """True when the text is an ASCII integer; range is not checked."""
    return _col(c).rlike(INT_TEXT)


def try_parse_int(c: Column | str) -> Column:
    """ASCII integer text in 32-bit range to INT; anything else gives null.

    The text is referenced once: the whole-string match is extracted (empty
    when there is none) and cast, so an expensive argument is evaluated once.
    """
    return F.regexp_extract(_col(c), INT_TEXT, 0).try_cast("int")


def parse_int(c: Column | str, what: str = "integer field") -> Column:
    """Like ``try_parse_int`` but a non-null unreadable value fails the job."""
    text = _col(c)
    parsed = try_parse_int(text)
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"bad {what}: "), text)).cast("int"))
    )


def try_parse_number(c: Column | str) -> Column:
    """Decimal number text (or NaN) to DOUBLE; anything else gives null."""
    return F.regexp_extract(_col(c), NUMBER_TEXT, 0).try_cast("double")


def local_to_epoch(c: Column | str, tz: str) -> Column:
    """Wall-clock text read in zone ``tz`` to 32-bit epoch seconds.

    Accepts ``yyyy-MM-dd`` optionally followed by a space or ``T`` and
    ``HH:mm:ss``, an optional fraction (cut toward zero) and an optional
    offset of its own, which is applied first. A time in a daylight-saving
    gap moves forward; an ambiguous time takes the earlier instant. Other
    text gives null. Requires the session time zone to be UTC.
    """
    instant = F.regexp_extract(_col(c), TIME_TEXT, 0).try_cast("timestamp")
    return wrap32(F.unix_timestamp(F.to_utc_timestamp(instant, tz)))


def millis_to_epoch(c: Column | str) -> Column:
    """Epoch milliseconds to 32-bit epoch seconds, cut toward zero."""
    # ``div`` on BIGINT truncates toward zero, as JVM long division does.
    return wrap32(F.call_function("div", _col(c).cast("bigint"), F.lit(1000)))


def canonical_timezone(c: Column | str) -> Column:
    """Map the EDT and EST abbreviations to a zone id; all else is unchanged."""
    zone = _col(c)
    out = zone
    for alias, name in ZONE_ALIASES.items():
        out = F.when(zone == F.lit(alias), F.lit(name)).otherwise(out)
    return out


def technology_code(c: Column | str) -> Column:
    """Vendor technology name to radio technology code; unknown or null is -1."""
    tech = _col(c)
    out = F.lit(-1)
    for name, code in reversed(list(TECHNOLOGY_CODES.items())):
        out = F.when(tech == F.lit(name), F.lit(code)).otherwise(out)
    return out.cast("int")


def _bin16(c: Column, what: str) -> Column:
    # 0.01-degree bin cut toward zero, checked on the double before the cast.
    scaled = F.nanvl(c.cast("double"), F.lit(0.0)) * F.lit(100.0)
    in_range = (scaled > F.lit(-32769.0)) & (scaled < F.lit(32768.0))
    return F.when(in_range, scaled.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} bin out of 16-bit range: "), c.cast("string"))).cast("int")
    )


def geo_cell_id(lat: Column | str, lng: Column | str) -> Column:
    """32-bit geographic bin: latitude bin in the high 16 bits, longitude in the low 16.

    Bins are ``CAST(x * 100 AS INT)`` in double arithmetic (toward zero) and
    NaN bins to 0. A bin outside the signed 16-bit range fails the job; a
    null argument gives null.
    """
    lat_c, lng_c = _col(lat), _col(lng)
    packed = F.shiftleft(_bin16(lat_c, "latitude"), 16).bitwiseOR(
        _bin16(lng_c, "longitude").bitwiseAND(F.lit(0xFFFF))
    )
    return F.when(lat_c.isNull() | lng_c.isNull(), F.lit(None).cast("int")).otherwise(packed)


def composite_cell_id(rnc: Column | str, cell: Column | str) -> Column:
    """Controller id times 65536 plus cell id, wrapped to 32 bits (an addition)."""
    rnc_c, cell_c = _col(rnc).cast("bigint"), _col(cell).cast("bigint")
    # Only the low 16 bits of the controller survive the multiplication mod 2^32.
    low = rnc_c.bitwiseAND(F.lit(0xFFFF))
    return wrap32(low * F.lit(65536) + cell_c)


def call_id(subscriber: Column | str, srnti: Column | str) -> Column:
    """First 8 bytes of MD5(subscriber-or-'null' || srnti) as a signed big-endian long."""
    text = F.concat(F.coalesce(_col(subscriber), F.lit("null")), _col(srnti).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")
