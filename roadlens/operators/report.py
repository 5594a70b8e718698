"""The traffic report: region, street and city statistics in one pass.

Readings are aggregated per segment id first (``operators.partials``); every
partial row, joined to its segment rows, is tagged with the groups it belongs
to -- the region when both end points are in the box, its street when the
segment starts and ends on one street, its city likewise -- and the tags are
exploded into a single grouped merge. One scan of the readings, one small join,
one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators import partials as P
from roadlens.operators.filters import same_city_flag, same_street_flag
from roadlens.operators.grid import segments_in_areas
from roadlens.schemas import DEFAULT_BOX, MEASURES, BBox


def _group(level: str, key: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), key.cast("string").alias("key"))


def _partial_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_")]


def traffic_report(readings: DataFrame, segments: DataFrame, box: BBox = DEFAULT_BOX, *, compat: bool = False) -> DataFrame:
    """``level, key, n`` and the nine statistics for the region, every street and every city.

    Street and city rows use all joined readings; only the region row is limited
    to the box. The region row exists even when the box holds nothing.
    """
    joined = P.with_segments(P.per_segment(readings), segments)
    parts = _partial_columns(joined)
    tags = F.array(
        F.when(box.contains_segment(), _group("region", F.lit(None))),
        F.when(same_street_flag(), _group("street", F.col("street_1"))),
        F.when(same_city_flag(), _group("city", F.col("city_1"))),
    )
    rows = joined.select(F.explode(F.filter(tags, lambda g: g.isNotNull())).alias("g"), *parts)
    # One empty partial row so that the region exists even when no segment lies in the box.
    spark = readings.sparkSession
    seed = spark.range(1).select(
        _group("region", F.lit(None)).alias("g"),
        *[F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in parts],
    )
    return rows.unionByName(seed).groupBy(F.col("g.level").alias("level"), F.col("g.key").alias("key")).agg(
        *P.merged_stats(compat=compat)
    )


def area_summaries(
    readings: DataFrame,
    segments: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """The region summary for every named rectangle, empty areas included.

    Segments meet the rectangles around them through a grid; per-segment partials of
    the readings then meet those pairs with an equi-join on the segment id. Readings
    never take part in a range comparison.
    """
    seg_areas = segments_in_areas(segments.select("report_id", "lat_1", "lon_1", "lat_2", "lon_2"), areas).select("report_id", "area_id")
    joined = P.with_segments(P.per_segment(readings), seg_areas, ["area_id"])
    stats = joined.groupBy("area_id").agg(*P.merged_stats())
    return (
        areas.select("area_id", "area_name")
        .join(stats, "area_id", "left")
        .select("area_id", "area_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), *stat_cols())
    )


def stat_cols() -> list[str]:
    return [f"{m}_{s}" for m in MEASURES for s in ("avg", "min", "max")]


def city_street_rollup(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per (city, street), per city (street NULL) and overall (both NULL): rows, mean speed, vehicles.

    Only segments on one street and in one city count. A seed row with no
    readings guarantees the grand total on empty input; its own detail and
    subtotal groups are dropped (real cities and streets are never NULL).
    """
    parts = P.per_segment(readings, measures=["avg_speed", "vehicle_count"])
    joined = P.with_segments(parts, segments, ["street_1", "street_2", "city_1", "city_2"])
    rows = joined.where(same_street_flag() & same_city_flag()).select(
        F.col("city_1").alias("city"), F.col("street_1").alias("street"), *_partial_columns(joined)
    )
    spark = readings.sparkSession
    seed = spark.range(1).select(
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("street"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in _partial_columns(rows)],
    )
    rolled = rows.unionByName(seed).rollup("city", "street").agg(
        P.row_count().alias("n"),
        P.merged_avg("avg_speed").alias("avg_speed_avg"),
        P.merged_sum("vehicle_count").alias("vehicle_count_sum"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.where((F.col("_gid") == 3) | (F.col("n") > 0)).drop("_gid")
