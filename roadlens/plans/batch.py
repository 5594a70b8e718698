"""Batch jobs over the stored tables.

Every function takes a session and the folder holding the tables
(``traffic_readings``, ``road_segments``, ``areas``) and returns a lazy
DataFrame; nothing is collected. The readings-to-segments join is shared and
always exact on the text of ``report_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import mask_non_ascii
from roadlens.operators import anomalies, congestion, delays, filters, forecast, graph, health, jams, names, quality, ranking, report, sketches, timeseries
from roadlens.operators import partials as P
from roadlens.operators.joins import enrich
from roadlens.operators.stats import measure_aggs
from roadlens.schemas import DEFAULT_BOX
from roadlens.session import new_work_dir
from roadlens.sources.tables import read_areas, read_readings, read_segments


def joined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading paired with every segment row of the same id."""
    return enrich(read_readings(spark, data_dir), read_segments(spark, data_dir))


def joined_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment-id partial aggregates of the readings, paired with every segment row of that id."""
    return P.with_segments(P.per_segment(read_readings(spark, data_dir)), read_segments(spark, data_dir))


# --- row-level views -------------------------------------------------------


def active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings that counted at least one vehicle."""
    return filters.active(read_readings(spark, data_dir))


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the attributes of their segment attached."""
    return joined_readings(spark, data_dir)


def bbox_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings whose segment lies strictly inside the default rectangle."""
    return filters.within_bbox(joined_readings(spark, data_dir), DEFAULT_BOX)


def same_street_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings on a segment that starts and ends on one street."""
    return filters.street_readings(joined_readings(spark, data_dir))


def same_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings on a segment that starts and ends in one city."""
    return filters.city_readings(joined_readings(spark, data_dir))


# --- the report ------------------------------------------------------------


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and statistics of the joined readings inside the default rectangle."""
    return filters.within_bbox(joined_partials(spark, data_dir)).agg(*P.merged_stats())


def region_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region summary with legacy seeded extremes (minima capped at 500, maxima floored at 0)."""
    return filters.within_bbox(joined_partials(spark, data_dir)).agg(*P.merged_stats(compat=True))


def street_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per street over all joined readings."""
    return filters.same_street(joined_partials(spark, data_dir)).groupBy("street").agg(*P.merged_stats())


def street_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filters.same_street(joined_partials(spark, data_dir))
    return rows.groupBy("street").agg(*P.merged_stats(compat=True))


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per city over all joined readings."""
    return filters.same_city(joined_partials(spark, data_dir)).groupBy("city").agg(*P.merged_stats())


def city_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filters.same_city(joined_partials(spark, data_dir))
    return rows.groupBy("city").agg(*P.merged_stats(compat=True))


def street_stats_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per (city, street), so namesake streets in different cities stay apart."""
    rows = filters.same_city(filters.same_street(joined_partials(spark, data_dir)))
    return rows.groupBy("city", "street").agg(*P.merged_stats())


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, street and city statistics as one lazy table keyed by (level, key)."""
    return report.traffic_report(read_readings(spark, data_dir), read_segments(spark, data_dir))


def write_traffic_report(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Compute the report once and write the region, street and city tables.

    One write partitioned by level gives the three tables as three folders
    (``level=region``, ``level=street``, ``level=city``); returns their paths.
    """
    traffic_report(spark, data_dir).write.mode("overwrite").partitionBy("level").parquet(output_dir)
    return {level: f"{output_dir}/level={level}" for level in ("region", "street", "city")}


def batch_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region, street and city result tables and return them as one table."""
    out = new_work_dir(spark, "traffic-report")
    write_traffic_report(spark, data_dir, out)
    return read_traffic_report(spark, out)


def read_traffic_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored region, street and city tables as one table."""
    stored = spark.read.parquet(output_dir)
    return stored.select("level", *[c for c in stored.columns if c != "level"])


def area_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region summary for every rectangle of the areas table."""
    return report.area_summaries(
        read_readings(spark, data_dir), read_segments(spark, data_dir), read_areas(spark, data_dir)
    )


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per stored segment id, with no join and no filter."""
    return read_readings(spark, data_dir).groupBy("report_id").agg(*measure_aggs())


def city_street_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street within city, city subtotals and a grand total."""
    return report.city_street_rollup(read_readings(spark, data_dir), read_segments(spark, data_dir))


# --- rankings --------------------------------------------------------------


def _peak_ranking(rows: DataFrame, key: str) -> DataFrame:
    peaks = rows.groupBy(key).agg(P.merged_max("vehicle_count").alias("vehicle_count_max"))
    peaks = peaks.where(F.col("vehicle_count_max").isNotNull())
    return ranking.positions(peaks, [F.desc("vehicle_count_max"), F.asc(key)])


def street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All streets by peak vehicle count, busiest first, ties by name."""
    return _peak_ranking(filters.same_street(joined_partials(spark, data_dir)), "street")


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cities by peak vehicle count, busiest first, ties by name."""
    return _peak_ranking(filters.same_city(joined_partials(spark, data_dir)), "city")


def top_busiest_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` streets with the most vehicles counted."""
    sums = (
        filters.same_street(joined_partials(spark, data_dir))
        .groupBy("street")
        .agg(P.merged_sum("vehicle_count").alias("vehicle_count_sum"))
        .where(F.col("vehicle_count_sum").isNotNull())
    )
    return ranking.top_k(sums, k, [F.desc("vehicle_count_sum"), F.asc("street")])


def slowest_streets_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` streets with the lowest mean speed."""
    speeds = (
        filters.same_street(joined_partials(spark, data_dir))
        .groupBy("street")
        .agg(P.merged_avg("avg_speed").alias("avg_speed_avg"), P.row_count().alias("n"))
        .where(F.col("avg_speed_avg").isNotNull())
    )
    return ranking.top_k(speeds, k, [F.asc("avg_speed_avg"), F.asc("street")]).select(
        "position", "street", "avg_speed_avg", "n"
    )


def top_streets_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Within each city, the ``k`` streets with the most vehicles counted."""
    sums = (
        filters.same_city(filters.same_street(joined_partials(spark, data_dir)))
        .groupBy("city", "street")
        .agg(P.merged_sum("vehicle_count").alias("vehicle_count_sum"))
        .where(F.col("vehicle_count_sum").isNotNull())
    )
    ranked = ranking.positions_within(sums, ["city"], [F.desc("vehicle_count_sum"), F.asc("street")], k=k)
    return ranked.select("city", "position", "street", "vehicle_count_sum")


# --- names -----------------------------------------------------------------


def ascii_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct street name with its ASCII-only form (non-ASCII code points become X)."""
    seg = read_segments(spark, data_dir)
    names = (
        seg.select(F.col("street_1").alias("street"))
        .union(seg.select(F.col("street_2").alias("street")))
        .where(F.col("street").isNotNull())
        .distinct()
    )
    return names.select("street", mask_non_ascii(F.col("street")).alias("ascii_name"))


def street_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a street name with its uses and the standard name of that street."""
    return names.standard_names(read_segments(spark, data_dir))


def street_junction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets grouped into networks connected by segments that join two streets."""
    nodes, edges = graph.street_graph(read_segments(spark, data_dir))
    return graph.connected_components(nodes, edges)


# --- data quality ----------------------------------------------------------


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment ids of readings that have no metadata, with row counts."""
    return quality.unmatched_readings(read_readings(spark, data_dir), read_segments(spark, data_dir))


def unused_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments that no reading refers to."""
    return quality.unused_segments(read_readings(spark, data_dir), read_segments(spark, data_dir))


def duplicate_segment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment ids listed more than once, and whether the copies agree."""
    return quality.duplicate_segment_ids(read_segments(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once, with their number of copies."""
    return quality.duplicate_rows(read_readings(spark, data_dir))


# --- time ------------------------------------------------------------------


def hourly_street_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean speed and vehicles per street and UTC hour."""
    return timeseries.hourly_street_stats(read_readings(spark, data_dir), read_segments(spark, data_dir))


def daily_city_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and vehicles per city and UTC day."""
    return timeseries.daily_city_volume(read_readings(spark, data_dir), read_segments(spark, data_dir))


def peak_hour_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each street, the hour of the day with the most vehicles."""
    return timeseries.peak_hour_per_street(read_readings(spark, data_dir), read_segments(spark, data_dir))


def segment_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and UTC day, how many five-minute intervals have a reading."""
    return timeseries.segment_daily_coverage(read_readings(spark, data_dir))


def street_travel_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median travel time per street and UTC day, and its change against the same weekday a week earlier."""
    return sketches.travel_time_trend(read_readings(spark, data_dir), read_segments(spark, data_dir))


def segment_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each segment was congested: start, end, lowest speed and vehicles of every episode."""
    return congestion.episodes(read_readings(spark, data_dir))


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion that spread from segment to segment, merged into whole jams with their start, end and size."""
    return jams.jams(congestion.episodes(read_readings(spark, data_dir)), read_segments(spark, data_dir))


# --- approximate summaries -------------------------------------------------


def approx_street_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of speed per street."""
    return sketches.speed_quantiles(read_readings(spark, data_dir), read_segments(spark, data_dir))


def approx_distinct_segments_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct segments with readings per city."""
    return sketches.distinct_segments(filters.same_city(joined_partials(spark, data_dir)))


def approx_heavy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments carrying at least one percent of all stored readings."""
    return sketches.heavy_hitters(read_readings(spark, data_dir), support=0.01)


# --- sensor health and daily profile -----------------------------------------


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment id: rows and rows with each kind of sensor fault."""
    return health.sensor_health(read_readings(spark, data_dir))


def street_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street and UTC hour of day: rows, mean speed and mean travel time."""
    return timeseries.hour_of_day_profile(read_readings(spark, data_dir), read_segments(spark, data_dir))


def segment_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose speed is less than half or more than twice their segment's typical speed for the hour."""
    return anomalies.speed_anomalies(read_readings(spark, data_dir))


def travel_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the last seven days from all days before, beside what was observed.

    The model, the forecasts and their mean absolute error are kept in one folder.
    """
    out = new_work_dir(spark, "travel-time-forecast")
    training, test = forecast.split_last_days(forecast.usable(read_readings(spark, data_dir)))
    forecast.fit(training, f"{out}/model")
    forecast.forecast(spark, test, f"{out}/model").write.parquet(f"{out}/forecasts")
    found = spark.read.parquet(f"{out}/forecasts")
    forecast.mean_absolute_error(found).write.parquet(f"{out}/error")
    return found


def street_hours_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle hours lost per street against free-flowing traffic."""
    return delays.hours_lost(read_readings(spark, data_dir), read_segments(spark, data_dir))


def segment_travel_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each segment's travel time changed most lastingly."""
    return delays.travel_time_shifts(read_readings(spark, data_dir))
