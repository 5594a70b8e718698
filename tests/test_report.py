"""The batch report on hand-checkable rows, in both modes, and its edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.operators import filters, report, stats
from roadlens.operators.joins import enrich
from roadlens.schemas import BBox
from tests.fixtures import readings_df, segments_df


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _triples(row, kind):
    return tuple(row[f"{m}_{kind}"] for m in ("avg_measured_time", "avg_speed", "vehicle_count"))


@pytest.fixture()
def joined(spark):
    return enrich(readings_df(spark), segments_df(spark))


def test_join_drops_unmatched_and_keeps_columns(joined):
    assert joined.count() == 7
    assert joined.columns[:2] == ["reading_id", "report_id"]
    assert joined.columns[-1] == "city_2"


def test_region_summary(joined):
    row = stats.summary(filters.within_bbox(joined)).first().asDict()
    assert row["n"] == 4
    assert _triples(row, "avg") == (70, 50, 6)
    assert _triples(row, "min") == (40, 30, 0)
    assert _triples(row, "max") == (100, 80, 12)


def test_street_stats_default_and_compat(joined):
    default = _rows(stats.grouped_stats(filters.same_street(joined), ["street"]), "street")
    compat = _rows(stats.grouped_stats(filters.same_street(joined), ["street"], compat=True), "street")
    assert set(default) == {"Coast Road", "Long Lane", "Nørre Alle"}
    assert default["Long Lane"]["n"] == 2
    assert _triples(default["Long Lane"], "avg") == (650, 7, 1)
    assert _triples(default["Long Lane"], "min") == (600, 4, 0)
    assert _triples(compat["Long Lane"], "min") == (500, 4, 0)
    assert _triples(default["Nørre Alle"], "avg") == (80, 40, 4)
    assert _triples(default["Nørre Alle"], "max") == (100, 50, 8)


def test_city_stats(joined):
    cities = _rows(stats.grouped_stats(filters.same_city(joined), ["city"]), "city")
    assert set(cities) == {"Alby", "Borup", "Corby"}
    alby = cities["Alby"]
    assert alby["n"] == 3
    assert _triples(alby, "avg") == pytest.approx((60, 170 / 3, 16 / 3))
    assert _triples(alby, "min") == (40, 40, 0)
    assert _triples(alby, "max") == (80, 80, 12)


def test_compat_report_clamps_street_minimum(spark):
    rep = report.traffic_report(readings_df(spark), segments_df(spark), compat=True)
    long_lane = [r for r in rep.collect() if r.key == "Long Lane"][0]
    assert long_lane.avg_measured_time_min == 500.0 and long_lane.avg_measured_time_max == 700.0


def test_one_pass_report_equals_separate_parts(spark):
    rep = report.traffic_report(readings_df(spark), segments_df(spark))
    by_key = {(r.level, r.key): r.asDict() for r in rep.collect()}
    assert by_key[("region", None)]["n"] == 4
    assert by_key[("street", "Long Lane")]["n"] == 2
    assert by_key[("city", "Corby")]["avg_measured_time_avg"] == 650
    assert len(by_key) == 1 + 3 + 3


def test_empty_box_gives_one_row_with_zero(spark, joined):
    nowhere = BBox(0.0, 1.0, 0.0, 1.0)
    row = stats.summary(filters.within_bbox(joined, nowhere)).collect()
    assert len(row) == 1 and row[0].n == 0 and row[0].avg_speed_avg is None
    compat = stats.summary(filters.within_bbox(joined, nowhere), compat=True).first()
    assert compat.avg_speed_min == 500 and compat.avg_speed_max == 0
    rep = report.traffic_report(readings_df(spark), segments_df(spark), nowhere)
    region = [r for r in rep.collect() if r.level == "region"]
    assert len(region) == 1 and region[0].n == 0


def test_negative_only_group(spark):
    df = spark.createDataFrame([("a", -3.0), ("a", -1.0)], "street string, avg_measured_time double")
    true = stats.grouped_stats(df, ["street"], measures=["avg_measured_time"]).first()
    compat = stats.grouped_stats(df, ["street"], measures=["avg_measured_time"], compat=True).first()
    assert true.avg_measured_time_max == -1.0
    assert compat.avg_measured_time_max == 0.0


def test_empty_names_are_a_key_and_null_matches_nothing(spark):
    seg = spark.createDataFrame(
        [("1", "", 56.5, 10.5, "C", "", 56.6, 10.6, "C"), ("2", None, 56.5, 10.5, "C", None, 56.6, 10.6, None)],
        "report_id string, street_1 string, lat_1 double, lon_1 double, city_1 string, "
        "street_2 string, lat_2 double, lon_2 double, city_2 string",
    )
    rd = readings_df(spark).limit(2).withColumn("report_id", F.when(F.col("reading_id") == 1, "1").otherwise("2"))
    joined = enrich(rd, seg)
    streets = [r.street for r in filters.same_street(joined).collect()]
    cities = [r.city for r in filters.same_city(joined).collect()]
    assert streets == [""]
    assert cities == ["C"]


def test_segment_listed_twice_counts_twice(spark):
    seg = segments_df(spark)
    doubled = seg.unionByName(seg.where(F.col("report_id") == "100002"))
    joined = enrich(readings_df(spark), doubled)
    assert joined.where(F.col("report_id") == "100002").count() == 2


def test_min_le_avg_le_max_in_default_mode(joined):
    for r in stats.grouped_stats(filters.same_city(joined), ["city"]).collect():
        for m in ("avg_measured_time", "avg_speed", "vehicle_count"):
            assert r[f"{m}_min"] <= r[f"{m}_avg"] <= r[f"{m}_max"]


def test_repartitioning_changes_nothing(spark):
    rd, seg = readings_df(spark), segments_df(spark)
    a = report.traffic_report(rd, seg).collect()
    b = report.traffic_report(rd.repartition(7), seg.repartition(3)).collect()

    def key(r):
        return (r.level, r.key or "")

    assert sorted(a, key=key) == sorted(b, key=key)
