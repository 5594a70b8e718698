"""Traffic over time: hourly, daily and time-of-day aggregates per street or city.

All buckets are UTC and computed with integer arithmetic on epoch microseconds
(see ``roadlens.functions.timebuckets``). Readings are first aggregated per
(segment id, time bucket) -- a partial aggregation inside every task -- and
only those partial rows meet the segment table (see ``operators.partials``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import hour_start, utc_day, utc_hour_of_day
from roadlens.operators import partials as P
from roadlens.operators.copies import dealt
from roadlens.operators.filters import same_city, same_street

INTERVALS_PER_DAY = 288  # five-minute intervals in a day

_STREET_ENDS = ["street_1", "street_2"]
_CITY_ENDS = ["city_1", "city_2"]


def _timed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("observed_at").isNotNull())


def hourly_street_stats(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per UTC hour and street: rows, mean speed and vehicles counted."""
    parts = P.per_segment(
        _timed(readings), [hour_start(F.col("observed_at")).alias("hour_start")], ["avg_speed", "vehicle_count"]
    )
    rows = same_street(P.with_segments(parts, segments, _STREET_ENDS))
    return rows.groupBy("hour_start", "street").agg(
        P.row_count().alias("n"),
        P.merged_avg("avg_speed").alias("avg_speed_avg"),
        P.merged_sum("vehicle_count").alias("vehicle_count_sum"),
    )


def daily_city_volume(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per UTC day and city: rows and vehicles counted."""
    parts = P.per_segment(_timed(readings), [utc_day(F.col("observed_at")).alias("day")], ["vehicle_count"])
    rows = same_city(P.with_segments(parts, segments, _CITY_ENDS))
    return rows.groupBy("day", "city").agg(
        P.row_count().alias("n"), P.merged_sum("vehicle_count").alias("vehicle_count_sum")
    )


def peak_hour_per_street(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """For each street, the UTC hour of day with the most vehicles (earliest hour on ties)."""
    counted = _timed(readings).where(F.col("vehicle_count").isNotNull())
    parts = P.per_segment(counted, [utc_hour_of_day(F.col("observed_at")).alias("hour")], ["vehicle_count"])
    per_hour = (
        same_street(P.with_segments(parts, segments, _STREET_ENDS))
        .groupBy("street", "hour")
        .agg(P.merged_sum("vehicle_count").alias("vehicle_count_sum"))
    )
    # Largest sum first, then the smallest hour: a struct max, no window or sort.
    best = F.max(F.struct(F.col("vehicle_count_sum"), (-F.col("hour")).alias("neg_hour")))
    return per_hour.groupBy("street").agg(best.alias("best")).select(
        "street",
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.vehicle_count_sum").alias("vehicle_count_sum"),
    )


def hour_of_day_profile(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per street and UTC hour of day: rows, mean speed and mean travel time (the typical day)."""
    parts = P.per_segment(
        _timed(readings), [utc_hour_of_day(F.col("observed_at")).alias("hour")], ["avg_speed", "avg_measured_time"]
    )
    rows = same_street(P.with_segments(parts, segments, _STREET_ENDS))
    return rows.groupBy("street", "hour").agg(
        P.row_count().alias("n"),
        P.merged_avg("avg_speed").alias("avg_speed_avg"),
        P.merged_avg("avg_measured_time").alias("avg_measured_time_avg"),
    )


def segment_daily_coverage(readings: DataFrame) -> DataFrame:
    """Per segment and UTC day: distinct five-minute stamps, rows and missing intervals."""
    rows = _timed(readings).select("report_id", utc_day(F.col("observed_at")).alias("day"), "observed_at")
    return (
        dealt(rows, "report_id", "day", count=readings.count())
        .groupBy("report_id", "day")
        .agg(F.count_distinct("observed_at").alias("intervals"), F.count(F.lit(1)).alias("n"))
        .withColumn("missing", F.greatest(F.lit(INTERVALS_PER_DAY) - F.col("intervals"), F.lit(0)).cast("long"))
    )
