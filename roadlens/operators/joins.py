"""Attach segment metadata to readings.

The segment table is a dimension: one line per road segment. Whether it is
broadcast is left to Spark, which knows its size in bytes and decides anew for
every query and every trigger of a stream. Beyond the broadcast threshold the join
shuffles, and adaptive execution splits the partition of a hot segment id (one
segment may carry a large share of all readings) instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schemas import SEGMENT_ATTRIBUTES

def enrich(
    readings: DataFrame,
    segments: DataFrame,
    *,
    how: str = "inner",
) -> DataFrame:
    """Join readings to every segment row with exactly the same ``report_id``.

    The comparison is exact text: case, spaces and Unicode form matter. A
    segment id listed twice pairs each reading twice; unmatched readings vanish
    (or keep NULL attributes with ``how='left'``). Output columns are the
    readings' columns followed by the segment attributes.
    """
    seg = segments.select("report_id", *SEGMENT_ATTRIBUTES)
    joined = readings.alias("r").join(seg.alias("s"), F.col("r.report_id") == F.col("s.report_id"), how)
    return joined.select(
        *[F.col(f"r.{c}") for c in readings.columns],
        *[F.col(f"s.{c}") for c in SEGMENT_ATTRIBUTES],
    )
