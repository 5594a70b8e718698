"""Rectangles around segments, against the comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from roadlens.operators import grid

ENDS = "report_id string, lat_1 double, lon_1 double, lat_2 double, lon_2 double"
BOUNDS = "area_id long, lat_min double, lat_max double, lon_min double, lon_max double"
ODD = [None, math.nan, math.inf, -math.inf, 0.0, 360.0, -1e300, 1e300]


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    segments, areas = [], []
    for i in range(400):
        lat, lon = rng.uniform(56, 57), rng.uniform(-1, 1)
        step = rng.choice([0, 1e-4, 0.1])
        segments.append((str(i % 390), lat, lon, lat + rng.uniform(-step, step), lon + rng.uniform(-step, step)))
    segments += [(f"odd{i}", *rng.choices(ODD, k=4)) for i in range(60)] + segments[:5]
    for i in range(300):
        lat, lon = rng.choice(segments[:400])[1:3]
        high, wide = (rng.choice([1e-5, 0.001, 0.05, 0.3, 2.8125, 90, 400]) for _ in "12")
        areas.append((i, lat - high * rng.random(), lat + high * rng.random(), lon - wide * rng.random(), lon + wide * rng.random()))
    areas += [(1000 + i, *rng.choices(ODD, k=4)) for i in range(60)] + [(7, 57.0, 56.0, -1.0, 1.0), (8, 56.25, 57.65625, -1.40625, 0.0), areas[0]]
    return segments, areas


def below(a, b) -> bool:
    """Comparison as in SQL: NULL is never below, NaN is above all else."""
    if a is None or b is None or math.isnan(a):
        return False
    return math.isnan(b) or a < b


def around(area, segment) -> bool:
    _, south, north, west, east = area
    _, lat_1, lon_1, lat_2, lon_2 = segment
    return all(below(south, lat) and below(lat, north) for lat in (lat_1, lat_2)) and all(below(west, lon) and below(lon, east) for lon in (lon_1, lon_2))


def test_pairs_equal_the_comparison_of_all(spark, tables):
    segments, areas = tables
    found = grid.segments_in_areas(spark.createDataFrame(segments, ENDS), spark.createDataFrame(areas, BOUNDS))
    expected = Counter((s[0], a[0]) for s in segments for a in areas if around(a, s))
    assert len(expected) > 1000
    assert Counter((r["report_id"], r["area_id"]) for r in found.select("report_id", "area_id").collect()) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_every_segment_row_keeps_its_place(spark, tables):
    segments, areas = tables
    found = grid.areas_of_segments(spark.createDataFrame(segments, ENDS), spark.createDataFrame(areas, BOUNDS)).collect()
    expected = Counter((s[0], tuple(sorted({a[0] for a in areas if around(a, s)}))) for s in segments)
    assert Counter((r["report_id"], tuple(sorted(r["area_ids"]))) for r in found) == expected
