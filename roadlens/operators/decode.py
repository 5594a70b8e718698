"""Decode raw reading lines and feed messages into typed readings.

Decoding never raises: every input row keeps a ``valid`` flag, so one pass can
feed both the typed table and its quarantine. A live stream must not fail on a
bad message, because after a restart it would fail on the same message again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.parsing import (
    compat_reading_struct,
    decode_payload,
    reading_struct,
    split_fields,
    strip_one_cr,
)
from roadlens.functions.timebuckets import seconds_between
from roadlens.schemas import MEASURES

HOUR_SECONDS = 3_600


def parse_once(df: DataFrame, keep: list[str], line: Column, parse) -> DataFrame:
    """Split ``line`` and parse it exactly once per row.

    Decoding a payload (JSON check, JSON parse, split) is the expensive part.
    Left as plain expressions, Catalyst would copy it into every output field
    and every filter pushed below the projection. A one-element ``explode``
    and an ``inline`` are generators, which Catalyst does not inline, so the
    split and the parsed fields are each computed once and then read as columns.
    """
    split = df.select(*keep, F.explode(F.array(split_fields(line))).alias("_parts"))
    return split.select(*keep, F.inline(F.array(parse(F.col("_parts")))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Reading lines with ``valid``, ``report_id`` and the three measures added."""
    return parse_once(lines, ["file_name", "line_no", "line"], strip_one_cr(F.col("line")), reading_struct)


def decode_messages(feed: DataFrame, *, with_event_time: bool = False) -> DataFrame:
    """Feed messages with ``valid``, ``report_id``, the three measures and optionally ``event_time``."""
    def parse(parts):
        return reading_struct(parts, with_event_time=with_event_time)

    return parse_once(feed, ["message_id", "value", "arrived_at"], decode_payload(F.col("value")), parse)


def decoded_readings(feed: DataFrame, *, with_event_time: bool = False) -> DataFrame:
    """Only the messages that decode into a reading."""
    return decode_messages(feed, with_event_time=with_event_time).where(F.col("valid")).drop("valid", "value")


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Messages that do not decode into a reading."""
    return decode_messages(feed).where(~F.col("valid")).select("message_id", "value", "arrived_at")


def decode_messages_compat(feed: DataFrame) -> DataFrame:
    """Decode in the legacy raw way and keep the rows with vehicles.

    Raw split with no JSON decoding, integer counts only, segment id cut to six
    characters; only rows with ``vehicle_count > 0`` remain.
    """
    parsed = parse_once(feed, ["message_id"], F.col("value"), compat_reading_struct)
    return parsed.where(F.col("valid") & (F.col("vehicle_count") > 0)).select("message_id", "report_id", *MEASURES)


def late_messages(feed: DataFrame, max_lag_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Decoded readings that arrived more than ``max_lag_seconds`` after their time stamp."""
    decoded = decoded_readings(feed, with_event_time=True)
    lag = seconds_between(F.col("arrived_at"), F.col("event_time"))
    return decoded.select("message_id", "report_id", "event_time", "arrived_at", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > F.lit(float(max_lag_seconds))
    )
