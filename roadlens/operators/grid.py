"""Which rectangles hold which segments, found through a grid instead of by comparing all pairs.

Every rectangle is filed under the cells of a grid at least twice as wide as
itself, so it touches four of them at most; its size decides which of the grids that
is. A segment looks up the one cell of each grid that its first end point lies in.
The two meet in an equi-join, and only then are the bounds compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOUNDS = ["lat_min", "lat_max", "lon_min", "lon_max"]
CELL_DEGREES = [360 / 4**level for level in range(10)]  # the finest cells are about 150 m high
EVERYWHERE = -1  # the grid of one cell, for rectangles wider than half of the coarsest cell


def _cell(level: Column, lat: Column, lon: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), lat.cast("long").alias("lat"), lon.cast("long").alias("lon"))


def cells_of_point(lat: str, lon: str) -> Column:
    """The cell of every grid that a point lies in."""
    own = [_cell(F.lit(level), F.floor(F.col(lat) / size), F.floor(F.col(lon) / size)) for level, size in enumerate(CELL_DEGREES)]
    return F.array(_cell(F.lit(EVERYWHERE), F.lit(0), F.lit(0)), *own)


def cells_of_area() -> Column:
    """The cells that a rectangle is filed under: one to four of one grid."""
    extent = F.greatest(F.col("lat_max") - F.col("lat_min"), F.col("lon_max") - F.col("lon_min"))
    cells = F.array(_cell(F.lit(EVERYWHERE), F.lit(0), F.lit(0)))
    for level, size in enumerate(CELL_DEGREES):  # a finer grid goes before a coarser one
        at = lambda bound, size=size: F.floor(F.col(bound) / size)
        corners = [_cell(F.lit(level), at(lat), at(lon)) for lat in BOUNDS[:2] for lon in BOUNDS[2:]]
        cells = F.when(2 * extent <= size, F.array_distinct(F.array(*corners))).otherwise(cells)
    return cells


def holds_segment() -> Column:
    """Both end points strictly inside the rectangle; NULL if a coordinate is."""
    inside = F.lit(True)
    for end in ("1", "2"):
        for axis in ("lat", "lon"):
            inside &= (F.col(f"{axis}_{end}") > F.col(f"{axis}_min")) & (F.col(f"{axis}_{end}") < F.col(f"{axis}_max"))
    return inside


def _filed(areas: DataFrame) -> DataFrame:
    some = areas.where("lat_min < lat_max AND lon_min < lon_max")  # others hold nothing
    return some.select("area_id", *BOUNDS, F.explode(cells_of_area()).alias("_cell"))


def segments_in_areas(segments: DataFrame, areas: DataFrame) -> DataFrame:
    """One row for each segment row and each rectangle around it: the segment's columns and ``area_id``."""
    looked_up = segments.withColumn("_cell", F.explode(cells_of_point("lat_1", "lon_1")))
    return looked_up.join(_filed(areas), "_cell").where(holds_segment()).select(*[looked_up[c] for c in segments.columns], "area_id")


def areas_of_segments(segments: DataFrame, areas: DataFrame) -> DataFrame:
    """Every segment row with ``area_ids``: the rectangles around it (maybe none)."""
    rows = segments.withColumn("_row", F.monotonically_increasing_id())
    looked_up = rows.withColumn("_cell", F.explode(cells_of_point("lat_1", "lon_1"))).join(_filed(areas), "_cell", "left")
    found = F.collect_set(F.when(holds_segment(), F.col("area_id"))).alias("area_ids")
    return looked_up.groupBy("_row", *segments.columns).agg(found).drop("_row")
