"""Day patterns: how the traffic of a segment spreads over the hours, and which segments are alike.

Only means per segment and hour are grouped, so the work after the first
aggregation depends on the number of segments, not of readings.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import utc_hour_of_day
from roadlens.operators.copies import once

GROUPS = 5
HOURS = 24
STARTS = 8  # fits from different starting points, of which the closest is kept


def day_patterns(readings: DataFrame) -> DataFrame:
    """``report_id`` and ``pattern``: the share of each UTC hour in the segment's traffic of a mean day.

    Copies of a reading count once. Segments without readings in some hour, or
    without any vehicle, have no pattern.
    """
    counted = F.col("observed_at").isNotNull() & F.col("vehicle_count").isNotNull()
    used = once(readings, counted, "report_id", "observed_at", "vehicle_count")
    hours = used.groupBy("report_id", utc_hour_of_day(F.col("observed_at")).alias("hour")).agg(F.avg("vehicle_count").alias("mean"))
    days = hours.groupBy("report_id").agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("hours"), F.sum("mean").alias("total"))
    whole = days.where((F.size("hours") == HOURS) & (F.col("total") > 0))
    return whole.select("report_id", F.transform("hours", lambda h: h["mean"] / F.col("total")).alias("pattern"))


def fit_groups(patterns: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> KMeansModel | None:
    """Mean patterns of ``groups`` groups of similar segments; None if there is no pattern.

    With fewer different patterns than groups, each of them is a group.
    """
    different = patterns.select("pattern").distinct().limit(groups).count()
    if different == 0:
        return None
    points = patterns.select(array_to_vector("pattern").alias("features")).persist()
    try:
        # The solver by rows also works when there are fewer centers to find than asked for.
        means = KMeans(k=max(different, 2), maxIter=100, tol=0.0, solver="row")
        fits = [means.copy({means.seed: seed}).fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    return min(fits, key=lambda fit: (-len(fit.clusterCenters()), fit.summary.trainingCost))


def place(patterns: DataFrame, model: KMeansModel) -> DataFrame:
    """``patterns`` with ``pattern_group``, from 1: the group whose mean pattern is nearest."""
    placed = model.transform(patterns.withColumn("features", array_to_vector("pattern")))
    return placed.select("report_id", "pattern", (F.col("prediction") + 1).alias("pattern_group"))
