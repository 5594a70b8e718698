"""Column expressions that turn raw reading lines and feed payloads into typed fields.

A reading line has comma-separated fields with no quoting:

    status, avgMeasuredTime, avgSpeed, extID, medianMeasuredTime,
    TIMESTAMP, vehicleCount, _id, REPORT_ID

Only fields 1, 2 and 6 (the three measures), 5 (the time stamp) and 8 (the
segment id) are used. All parsing stays in JVM expressions so it runs inside
whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions in a reading line (zero-based).
TIME_FIELD = 1
SPEED_FIELD = 2
TIMESTAMP_FIELD = 5
COUNT_FIELD = 6
READING_ID_FIELD = 7
REPORT_ID_FIELD = 8
MIN_FIELDS = 9

# A decimal number: optional sign, digits, optional fraction. '\z' anchors at the
# very end, so a trailing line break inside a field does not pass.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer: optional sign and digits only ('7.0' fails).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A time stamp as written in reading lines: YYYY-MM-DDThh:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A complete JSON string literal (and nothing else). Possessive quantifiers keep
# the regex engine from recursing once per character on long payloads.
JSON_STRING_PATTERN = r'^"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"\z'


def split_fields(line: Column) -> Column:
    """Split on every comma; no quoting, no trimming, empty fields kept."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field access that yields NULL when the line is too short."""
    return F.get(fields, index)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """Cast a checked decimal field; unchecked text becomes NULL instead of failing."""
    return F.when(is_decimal(text), text.cast("double"))


def utc_timestamp(text: Column) -> Column:
    """Read ``YYYY-MM-DDThh:mm:ss`` as UTC, whatever the session time zone; NULL if malformed."""
    return F.when(
        F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False)),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def strip_line_end(text: Column) -> Column:
    """Drop trailing carriage returns and line feeds."""
    return F.regexp_replace(text, r"[\r\n]+\z", "")


def strip_one_cr(text: Column) -> Column:
    """Drop one trailing carriage return, as left by files with CRLF line ends."""
    return F.regexp_replace(text, r"\r\z", "")


def payload_text(value: Column) -> Column:
    """The text of a feed payload: decoded if it is exactly one JSON string literal, else as it is."""
    is_json_string = F.coalesce(value.rlike(JSON_STRING_PATTERN), F.lit(False))
    decoded = F.try_variant_get(F.try_parse_json(value), "$", "string")
    return F.when(is_json_string, decoded).otherwise(value)


def decode_payload(value: Column) -> Column:
    """Turn a feed payload into one reading line: its text without trailing line ends."""
    return strip_line_end(payload_text(value))


def reading_struct(parts: Column, *, with_event_time: bool = False) -> Column:
    """Parse the split fields of a reading line into a struct.

    ``valid`` is true when the line has at least nine fields and fields 1, 2 and
    6 are decimal numbers (and, with ``with_event_time``, field 5 is a well-formed
    time stamp). ``report_id`` is field 8, whole.
    """
    time_s = field(parts, TIME_FIELD)
    speed_s = field(parts, SPEED_FIELD)
    count_s = field(parts, COUNT_FIELD)
    valid = (F.size(parts) >= MIN_FIELDS) & is_decimal(time_s) & is_decimal(speed_s) & is_decimal(count_s)
    members = [
        F.coalesce(valid, F.lit(False)).alias("valid"),
        field(parts, REPORT_ID_FIELD).alias("report_id"),
        to_double(time_s).alias("avg_measured_time"),
        to_double(speed_s).alias("avg_speed"),
        to_double(count_s).alias("vehicle_count"),
    ]
    if with_event_time:
        event_time = utc_timestamp(field(parts, TIMESTAMP_FIELD))
        members[0] = F.coalesce(valid & event_time.isNotNull(), F.lit(False)).alias("valid")
        members.append(event_time.alias("event_time"))
    return F.struct(*members)


def compat_reading_struct(parts: Column) -> Column:
    """Parse the raw split of a payload in the legacy way.

    The payload is split without JSON decoding. Fields 1 and 2 must be decimal
    numbers and field 6 an integer; the segment id is the first six characters
    of field 8, which cuts off an encoded line end and any extra digits.
    """
    time_s = field(parts, TIME_FIELD)
    speed_s = field(parts, SPEED_FIELD)
    count_s = field(parts, COUNT_FIELD)
    valid = (F.size(parts) >= MIN_FIELDS) & is_decimal(time_s) & is_decimal(speed_s) & is_integer(count_s)
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.substring(field(parts, REPORT_ID_FIELD), 1, 6).alias("report_id"),
        to_double(time_s).alias("avg_measured_time"),
        to_double(speed_s).alias("avg_speed"),
        F.when(is_integer(count_s), count_s.cast("double")).alias("vehicle_count"),
    )
