"""Tell commuter roads from night and leisure roads by their traffic over the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import patterns
from roadlens.session import new_work_dir
from roadlens.sources.tables import read_readings


def segment_day_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment's day pattern and its group.

    The groups' mean patterns are kept beside the patterns, as a model that
    ``patterns.place`` puts new segments into groups with.
    """
    out = new_work_dir(spark, "day-patterns")
    patterns.day_patterns(read_readings(spark, data_dir)).write.parquet(f"{out}/patterns")
    found = spark.read.parquet(f"{out}/patterns")
    model = patterns.fit_groups(found)
    if model is None:
        return found.withColumn("pattern_group", F.lit(None).cast("int"))
    model.save(f"{out}/groups")
    return patterns.place(found, model)
