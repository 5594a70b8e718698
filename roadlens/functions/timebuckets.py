"""Time-bucket expressions that do not depend on the session time zone.

Buckets are computed on epoch microseconds with exact integer arithmetic, so an
hour, a UTC day or a 10-second micro-batch window means the same on every
cluster regardless of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def truncate(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def hour_start(ts: Column) -> Column:
    return truncate(ts, 3_600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    micros = F.unix_micros(ts)
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
