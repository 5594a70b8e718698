"""Aggregating per segment before the join equals joining every reading first."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.operators import filters, report, stats
from roadlens.operators import partials as P
from roadlens.operators.joins import enrich
from roadlens.schemas import SEGMENTS_SCHEMA

READINGS = (
    "reading_id long, report_id string, status string, avg_measured_time double, avg_speed double, "
    "ext_id long, median_measured_time double, vehicle_count double, observed_at timestamp"
)
IDS = ["1", "2", "3", "4", "4 "]
NAMES = ["A", "B", "", None, "a"]
measure = st.one_of(st.none(), st.integers(-5, 600).map(float))
reading = st.tuples(st.sampled_from(IDS), measure, measure, measure)
segment = st.tuples(
    st.sampled_from(IDS[:4]), st.sampled_from(NAMES), st.sampled_from(NAMES), st.sampled_from(NAMES), st.sampled_from(NAMES),
    st.sampled_from([56.5, 56.0, None]),
)


def _frames(spark, readings, segments):
    rd = spark.createDataFrame(
        [(i, r, "OK", t, s, 0, 0.0, c, None) for i, (r, t, s, c) in enumerate(readings)], READINGS
    )
    seg = spark.createDataFrame(
        [(r, s1, lat, 10.5, c1, s2, 56.6, 10.6, c2) for r, s1, s2, c1, c2, lat in segments], SEGMENTS_SCHEMA
    )
    return rd, seg


def _as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for col, v in a[k].items():
            w = b[k][col]
            if v is None or w is None:
                assert v is None and w is None, (k, col, v, w)
            elif isinstance(v, str):
                assert v == w
            else:
                assert math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9), (k, col, v, w)


@settings(max_examples=6, deadline=None)
@given(
    readings=st.lists(reading, min_size=0, max_size=40),
    segments=st.lists(segment, min_size=1, max_size=8),
    compat=st.booleans(),
)
def test_street_stats_agree(spark, readings, segments, compat):
    rd, seg = _frames(spark, readings, segments)
    direct = stats.grouped_stats(filters.same_street(enrich(rd, seg)), ["street"], compat=compat)
    merged = filters.same_street(P.with_segments(P.per_segment(rd), seg)).groupBy("street").agg(
        *P.merged_stats(compat=compat)
    )
    _same(_as_dict(direct, "street"), _as_dict(merged, "street"))


@settings(max_examples=4, deadline=None)
@given(readings=st.lists(reading, min_size=0, max_size=40), segments=st.lists(segment, min_size=1, max_size=8))
def test_region_summary_agrees(spark, readings, segments):
    rd, seg = _frames(spark, readings, segments)
    direct = stats.summary(filters.within_bbox(enrich(rd, seg))).first().asDict()
    rep = report.traffic_report(rd, seg)
    region = [r.asDict() for r in rep.collect() if r.level == "region"]
    assert len(region) == 1
    merged = {k: v for k, v in region[0].items() if k not in ("level", "key")}
    _same({0: direct}, {0: merged})
