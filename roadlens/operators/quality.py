"""Data-quality checks on readings and segment metadata.

Each check is one anti-join or one aggregation; none collects rows to the
driver. Readings are counted per id in every task before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.copies import dealt


def unmatched_readings(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Segment ids of readings with no metadata row, with their row counts (repeats included)."""
    counted = readings.groupBy("report_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(segments.select("report_id").distinct(), "report_id", "left_anti")


def unused_segments(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct segment ids that no reading refers to.

    The readings side is first reduced to its distinct ids (a partial
    aggregation in every task), so the anti-join shuffles ids, not readings.
    """
    used = readings.select("report_id").distinct()
    return segments.select("report_id").distinct().join(used, "report_id", "left_anti")


def duplicate_segment_ids(segments: DataFrame) -> DataFrame:
    """Ids listed more than once, with row and distinct-version counts (NULL equals NULL)."""
    versions = segments.groupBy(*segments.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("report_id")
        .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def duplicate_rows(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once. ``reading_id`` identifies a reading: rows that share it are copies."""
    rows = dealt(readings.select("reading_id", "report_id"), "reading_id")
    copies = rows.groupBy("reading_id", "report_id").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select("reading_id", "report_id", "copies")
