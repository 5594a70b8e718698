"""Readings far from their segment's typical speed for the hour: incident flags.

The typical speed of a segment at an hour of the day is the median of its
speeds at that UTC hour over all days. Medians come from KLL sketches built per
(segment id, hour) in every task and merged -- bounded memory even for a hot
segment; they are exact while a group holds fewer values than the sketch size.
The median table (segments x 24 rows) then meets the readings in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import utc_hour_of_day
from roadlens.operators.sketches import KLL_K

# A reading is flagged when its speed is below typical / FACTOR or above typical * FACTOR.
FACTOR = 2.0


def typical_speeds(readings: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per segment id and UTC hour of day: the median speed and how many speeds it summarises."""
    timed = readings.where(F.col("avg_speed").isNotNull() & F.col("observed_at").isNotNull())
    sketches = timed.groupBy("report_id", utc_hour_of_day(F.col("observed_at")).alias("hour")).agg(
        F.kll_sketch_agg_double("avg_speed", F.lit(k)).alias("_sketch"), F.count(F.lit(1)).alias("samples")
    )
    return sketches.select(
        "report_id", "hour", "samples", F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("typical_speed")
    )


def speed_anomalies(
    readings: DataFrame,
    factor: float = FACTOR,
) -> DataFrame:
    """Readings whose speed is more than ``factor`` times below or above their typical speed.

    Where the typical speed is 0, every moving vehicle is above any multiple of it;
    ``ratio`` is then infinite.
    """
    typical = typical_speeds(readings)
    timed = readings.where(F.col("avg_speed").isNotNull() & F.col("observed_at").isNotNull()).select(
        "reading_id", "report_id", "observed_at", "avg_speed", utc_hour_of_day(F.col("observed_at")).alias("hour")
    )
    speed, usual = F.col("avg_speed"), F.col("typical_speed")
    flagged = timed.join(typical, ["report_id", "hour"]).where((speed * factor < usual) | (speed > usual * factor))
    ratio = F.when(usual == 0, F.lit(float("inf"))).otherwise(F.try_divide(speed, usual))
    return flagged.select("reading_id", "report_id", "observed_at", "hour", "avg_speed", "typical_speed", ratio.alias("ratio"))
