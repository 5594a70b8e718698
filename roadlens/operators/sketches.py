"""Approximate summaries with bounded memory per group.

KLL quantile sketches and HyperLogLog++ distinct counts keep a fixed-size
sketch per group and merge sketches across tasks, so a street or city holding a
large share of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import utc_day
from roadlens.operators.filters import same_street
from roadlens.operators.partials import with_segments

# KLL sketch size: rank error about 0.15% at k = 2000 (exact below k values).
KLL_K = 2_000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def speed_quantiles(readings: DataFrame, segments: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per street: exact count of speeds and approximate median and 90th percentile.

    A KLL sketch of the speeds is built per segment id in every task (bounded
    size, mergeable); only the sketches are shuffled and joined to the segment
    rows, then merged per street. The readings never meet the segment table,
    and a hot street merges sketches instead of gathering its values.
    """
    speeds = readings.where(F.col("avg_speed").isNotNull())
    per_segment = speeds.groupBy("report_id").agg(
        F.kll_sketch_agg_double("avg_speed", F.lit(k)).alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    rows = same_street(with_segments(per_segment, segments, ["street_1", "street_2"]))
    merged = rows.groupBy("street").agg(
        F.kll_merge_agg_double("_sketch", F.lit(k)).alias("_sketch"), F.sum("_n").alias("n")
    )
    return merged.select(
        "street",
        F.col("n").cast("long").alias("n"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("speed_p50"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.9)).alias("speed_p90"),
    )


def travel_time_trend(readings: DataFrame, segments: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per street and UTC day: rows, median travel time, and its change against seven days before.

    Sketches are built per segment id and day and merged per street, as in
    ``speed_quantiles``. ``change`` is NULL where the street has no row for the day a
    week earlier; other weeks never fill a gap.
    """
    timed = readings.where(F.col("avg_measured_time").isNotNull() & F.col("observed_at").isNotNull())
    per_segment = timed.groupBy("report_id", utc_day(F.col("observed_at")).alias("day")).agg(
        F.kll_sketch_agg_double("avg_measured_time", F.lit(k)).alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    rows = same_street(with_segments(per_segment, segments, ["street_1", "street_2"]))
    daily = rows.groupBy("street", "day").agg(
        F.kll_merge_agg_double("_sketch", F.lit(k)).alias("_sketch"), F.sum("_n").alias("n")
    )
    medians = daily.select(
        "street", "day", "n", F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("median_time")
    )
    week_before = Window.partitionBy("street").orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    return medians.withColumn("change", F.col("median_time") - F.max("median_time").over(week_before))


def distinct_segments(city_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per city: estimated number of distinct segment ids among its rows."""
    return city_rows.groupBy("city").agg(F.approx_count_distinct("report_id", rsd).alias("segments"))


def heavy_hitters(readings: DataFrame, support: float = 0.01) -> DataFrame:
    """Segment ids carrying at least ``support`` of all rows, with their row counts.

    Counting per id is a partial aggregation (a few thousand ids per task at
    most), so the counts are exact and the shuffle is tiny; the total is one
    row-count scan, which Parquet answers without reading column data.
    """
    total = readings.count()
    threshold = support * total
    return (
        readings.groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(threshold))
    )
