"""Delays: hours lost against free-flowing traffic, and lasting shifts of a segment's travel time.

Both start from small summaries that every task builds for itself: a histogram of
travel times per segment, and the moments of each segment's days. What a window then
walks through is as long as the distinct times or days of one segment, however many
readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import utc_day
from roadlens.operators.copies import once
from roadlens.operators.filters import same_street

FREE_PERCENT = 15  # of a segment's readings are no slower than its free travel time
LEAST_DAYS = 7
TIE = 1e-9


def hours_lost(readings: DataFrame, segments: DataFrame, free_percent: int = FREE_PERCENT) -> DataFrame:
    """Per street: readings, vehicles and the vehicle hours they lost against the free travel time of their segment.

    The free travel time is the smallest that at least ``free_percent`` of a
    segment's readings do not exceed. A segment counts once for each street it starts
    and ends on.
    """
    used = once(readings, (F.col("avg_measured_time") > 0) & (F.col("vehicle_count") > 0), "report_id", "avg_measured_time", "vehicle_count")
    times = used.groupBy("report_id", "avg_measured_time").agg(F.count("*").alias("_n"), F.sum("vehicle_count").alias("_vehicles"))
    segment = Window.partitionBy("report_id")
    as_fast = F.sum("_n").over(segment.orderBy("avg_measured_time"))
    ranked = times.withColumns({"_as_fast": as_fast, "_all": F.sum("_n").over(segment)})
    free = F.min(F.when(F.col("_as_fast") * 100 >= F.col("_all") * free_percent, F.col("avg_measured_time"))).over(segment)
    lost = F.greatest(F.col("avg_measured_time") - F.col("_free"), F.lit(0.0)) * F.col("_vehicles")
    per_segment = ranked.withColumn("_free", free).groupBy("report_id").agg(
        F.sum("_n").alias("_n"), F.sum("_vehicles").alias("_vehicles"), F.sum(lost).alias("_lost")
    )
    streets = same_street(segments).select("report_id", "street").distinct()
    return per_segment.join(streets, "report_id").groupBy("street").agg(
        F.sum("_n").alias("n"), F.sum("_vehicles").alias("vehicle_count_sum"), (F.sum("_lost") / 3600).alias("hours_lost")
    )


def travel_time_shifts(readings: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Per segment, the day that best splits its travel times into a time before and a time after.

    The best split leaves the smallest squared differences from the means of its two
    sides; of splits that are equal but for rounding the earliest counts. Each side
    needs readings on ``least_days`` days. ``explained`` is the share of all squared
    differences from the overall mean that the split removes.
    """
    used = once(readings, F.col("observed_at").isNotNull() & (F.col("avg_measured_time") > 0), "report_id", "observed_at", "avg_measured_time")
    time = F.col("avg_measured_time")
    days = used.groupBy("report_id", utc_day(F.col("observed_at")).alias("day")).agg(
        F.count("*").alias("_n"), F.avg(time).alias("_mean"), (F.var_pop(time) * F.count("*")).alias("_within"),
        F.min(time).alias("_least"), F.max(time).alias("_most"),
    )
    segment = Window.partitionBy("report_id")
    earlier = segment.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n_all, mean_all = F.sum("_n").over(segment), F.sum(F.col("_n") * F.col("_mean")).over(segment) / F.sum("_n").over(segment)
    placed = days.select("*", n_all.alias("_all"), mean_all.alias("_middle"), F.count("*").over(segment).alias("_days"))
    # Differences from the overall mean keep their digits, whatever the size of the times.
    apart = F.col("_n") * (F.col("_mean") - F.col("_middle"))
    spread = F.col("_within") + apart * (F.col("_mean") - F.col("_middle"))
    split = placed.select(
        "*", F.sum(spread).over(segment).alias("_total"), F.sum("_n").over(earlier).alias("_before"), F.sum(apart).over(earlier).alias("_sum"),
        F.count("*").over(earlier).alias("_days_before"), (F.min("_least").over(segment) < F.max("_most").over(segment)).alias("_varied"),
    )
    fair = (F.col("_days_before") >= least_days) & (F.col("_days") - F.col("_days_before") >= least_days) & F.col("_varied")
    after = F.col("_all") - F.col("_before")
    gained = F.pow("_sum", F.lit(2)) * F.col("_all") / (F.col("_before") * after)
    scored = split.where(fair).withColumn("_gained", gained)
    good = scored.withColumn("_best", F.max("_gained").over(segment)).where(F.col("_best") - F.col("_gained") < F.lit(TIE) * F.col("_total"))
    return good.groupBy("report_id").agg(
        F.min("day").alias("shift_day"),
        F.min_by(F.col("_middle") + F.col("_sum") / F.col("_before"), "day").alias("time_before"),
        F.min_by(F.col("_middle") - F.col("_sum") / after, "day").alias("time_after"),
        F.min_by(F.least(F.col("_gained") / F.col("_total"), F.lit(1.0)), "day").alias("explained"),
    )
