"""Declared schemas, measure names and the rectangle type.

Every reader uses an explicit schema, so no job depends on schema inference and
a file with a drifted layout fails at the scan instead of mid-pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The three measures, always in this order: travel time (s), speed (km/h), vehicles.
MEASURES = ("avg_measured_time", "avg_speed", "vehicle_count")

# Seeds of the legacy extremes: minima start at 500, maxima at 0.
COMPAT_MIN_SEED = 500.0
COMPAT_MAX_SEED = 0.0

READINGS_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("report_id", StringType()),
        StructField("status", StringType()),
        StructField("avg_measured_time", DoubleType()),
        StructField("avg_speed", DoubleType()),
        StructField("ext_id", LongType()),
        StructField("median_measured_time", DoubleType()),
        StructField("vehicle_count", DoubleType()),
        StructField("observed_at", TimestampType()),
    ]
)

SEGMENTS_SCHEMA = StructType(
    [
        StructField("report_id", StringType()),
        StructField("street_1", StringType()),
        StructField("lat_1", DoubleType()),
        StructField("lon_1", DoubleType()),
        StructField("city_1", StringType()),
        StructField("street_2", StringType()),
        StructField("lat_2", DoubleType()),
        StructField("lon_2", DoubleType()),
        StructField("city_2", StringType()),
    ]
)

SEGMENT_ATTRIBUTES = tuple(f.name for f in SEGMENTS_SCHEMA.fields if f.name != "report_id")

READING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("value", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

AREAS_SCHEMA = StructType(
    [
        StructField("area_id", LongType()),
        StructField("area_name", StringType()),
        StructField("lat_min", DoubleType()),
        StructField("lat_max", DoubleType()),
        StructField("lon_min", DoubleType()),
        StructField("lon_max", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "traffic_readings": READINGS_SCHEMA,
    "road_segments": SEGMENTS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "feed_messages": FEED_SCHEMA,
    "areas": AREAS_SCHEMA,
}


@dataclass(frozen=True)
class BBox:
    """An open latitude/longitude rectangle: edges and NULL coordinates are outside."""

    lat_min: float = 56.0
    lat_max: float = 57.0
    lon_min: float = 10.0
    lon_max: float = 11.0

    def contains(self, lat: Column, lon: Column) -> Column:
        """Strictly-inside test for one point.

        A NULL coordinate makes the test NULL, which ``where`` and ``when`` treat
        as false. Plain comparisons (no ``coalesce``) let Catalyst push the test
        into the Parquet reader.
        """
        return (
            (lat > F.lit(self.lat_min))
            & (lat < F.lit(self.lat_max))
            & (lon > F.lit(self.lon_min))
            & (lon < F.lit(self.lon_max))
        )

    def contains_segment(self) -> Column:
        """Both end points of a joined segment row strictly inside."""
        return self.contains(F.col("lat_1"), F.col("lon_1")) & self.contains(
            F.col("lat_2"), F.col("lon_2")
        )


# The default rectangle of the report: latitude 56..57, longitude 10..11.
DEFAULT_BOX = BBox()
