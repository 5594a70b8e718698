"""Sensor health: how much of each segment's data is usable.

Readings carry several kinds of fault: a status other than ``OK``, a travel
time of -1 (sensor error), a stalled sensor reporting 0 for time, speed and
count, missing measures, and clock resets that stamp readings in 1970. One
aggregation per segment counts them all, so a data team can see which sensors
to distrust before reading any statistic built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Readings stamped before 2000-01-01 00:00 UTC (in epoch microseconds) come
# from a sensor clock reset.
CLOCK_RESET_BEFORE_MICROS = 946_684_800_000_000


def _flag(cond) -> F.Column:
    return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))


def _zero(measure: str) -> F.Column:
    return F.col(measure) == F.lit(0.0)


def sensor_health(readings: DataFrame) -> DataFrame:
    """Per segment id: rows and the rows of each fault kind."""
    return readings.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n"),
        _flag(F.col("status") == F.lit("OK")).alias("status_ok"),
        _flag(F.col("status").isNull() | (F.col("status") != F.lit("OK"))).alias("status_other"),
        _flag(F.col("avg_measured_time") == F.lit(-1.0)).alias("time_errors"),
        _flag(_zero("avg_measured_time") & _zero("avg_speed") & _zero("vehicle_count")).alias("stalled"),
        _flag(
            F.col("avg_measured_time").isNull() | F.col("avg_speed").isNull() | F.col("vehicle_count").isNull()
        ).alias("missing_measures"),
        _flag(F.col("observed_at").isNull()).alias("missing_time"),
        _flag(F.unix_micros("observed_at") < F.lit(CLOCK_RESET_BEFORE_MICROS)).alias("clock_resets"),
    )

