"""Row filters over readings and joined readings.

Comparisons are exact: NULL matches nothing, '' equals '', and case, trailing
spaces and Unicode normal form all make different names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schemas import DEFAULT_BOX, MEASURES, BBox


def active(readings: DataFrame) -> DataFrame:
    """Readings that counted at least one vehicle; NULL counts are dropped."""
    return readings.where(F.col("vehicle_count") > 0)


def within_bbox(joined: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Joined rows whose segment has both end points strictly inside ``box``."""
    return joined.where(box.contains_segment())


def same_street_flag():
    """True when both ends name the same street; NULL (treated as false) when either is NULL."""
    return F.col("street_1") == F.col("street_2")


def same_city_flag():
    """True when both ends name the same city; NULL (treated as false) when either is NULL."""
    return F.col("city_1") == F.col("city_2")


def same_street(joined: DataFrame) -> DataFrame:
    """Joined rows whose segment starts and ends on one street, keyed by ``street``."""
    return joined.where(same_street_flag()).withColumn("street", F.col("street_1"))


def same_city(joined: DataFrame) -> DataFrame:
    """Joined rows whose segment starts and ends in one city, keyed by ``city``."""
    return joined.where(same_city_flag()).withColumn("city", F.col("city_1"))


def street_readings(joined: DataFrame) -> DataFrame:
    """Reading id, segment id, street and the three measures of same-street rows."""
    return same_street(joined).select("reading_id", "report_id", "street", *MEASURES)


def city_readings(joined: DataFrame) -> DataFrame:
    """Reading id, segment id, city and the three measures of same-city rows."""
    return same_city(joined).select("reading_id", "report_id", "city", *MEASURES)
