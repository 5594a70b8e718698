"""Congestion episodes: runs of slow intervals of a segment.

Readings are first merged per segment and time stamp, so the series that a window
walks through holds one narrow row per moment at which the segment reported. Its
length is bounded by the time covered, however many readings a hot segment has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import seconds_between
from roadlens.operators.copies import once

SLOW_SHARE = 0.5  # of the segment's mean speed
LONGEST_GAP_SECONDS = 30 * 60


def episodes(readings: DataFrame, slow_share: float = SLOW_SHARE, longest_gap: int = LONGEST_GAP_SECONDS) -> DataFrame:
    """One row per longest run of slow times of a segment.

    Only readings with vehicles, a speed and a time stamp count, copies once. A time
    is slow if its mean speed is below ``slow_share`` of the mean over all readings of
    the segment. A run ends at a time that is not slow and at a gap of more than
    ``longest_gap`` seconds.
    """
    moving = F.col("observed_at").isNotNull() & F.col("avg_speed").isNotNull() & (F.col("vehicle_count") > 0)
    used = once(readings, moving, "report_id", "observed_at", "avg_speed", "vehicle_count")
    times = used.groupBy("report_id", "observed_at").agg(
        F.sum("avg_speed").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.sum("vehicle_count").alias("_vehicles")
    )
    segment = Window.partitionBy("report_id")
    in_time = segment.orderBy("observed_at")
    normal = F.sum("_sum").over(segment) / F.sum("_n").over(segment)
    speed = F.col("_sum") / F.col("_n")
    judged = times.select("report_id", "observed_at", "_vehicles", speed.alias("_speed"), (speed < normal * slow_share).alias("_slow"))
    gap = seconds_between(F.col("observed_at"), F.lag("observed_at").over(in_time))
    follows = F.lag("_slow", 1, False).over(in_time) & (gap <= longest_gap)
    begun = judged.withColumn("_starts", F.col("_slow") & ~F.coalesce(follows, F.lit(False)))
    numbered = begun.withColumn("_episode", F.sum(F.col("_starts").cast("long")).over(in_time)).where("_slow")
    return numbered.groupBy("report_id", "_episode").agg(
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("ended_at"),
        F.count(F.lit(1)).alias("intervals"),
        F.min("_speed").alias("lowest_speed"),
        F.sum("_vehicles").alias("vehicle_count_sum"),
    ).drop("_episode")
