"""The consolidated history, congestion episodes and raw files on small made-up rows."""

from __future__ import annotations

import datetime as dt

from roadlens.operators.congestion import episodes
from roadlens.plans import history, raw_files
from roadlens.schemas import FEED_SCHEMA, READING_LINES_SCHEMA, READINGS_SCHEMA

NOON = dt.datetime(2026, 5, 30, 12)


def _line(reading_id, report_id: str, speed: str = "50") -> str:
    return f"OK,60,{speed},0,0,2026-05-30T12:00:00,4,{reading_id},{report_id}"


def test_history_prefers_tables_then_files_and_loads_once(spark, scratch):
    readings = spark.createDataFrame([(1, "table", "OK", 60.0, 50.0, 0, 0.0, 4.0, NOON)] * 2, READINGS_SCHEMA)
    lines = [("b", 1, _line(2, "later file")), ("a", 9, _line(2, "file") + "\r"), ("a", 1, _line(1, "file")), ("a", 2, ""), ("a", 3, _line("x", "no id"))]
    # Made-up payloads: two lines in one, the second known from a file; junk; a number that is no integer of 64 bits.
    values = [_line(3, "feed") + "\n" + _line(2, "feed") + "\n", "junk", _line("9" * 30, "too long"), _line(3, "second message")]
    feed = spark.createDataFrame([(i, "t", 0, i, v, NOON) for i, v in enumerate(values)], FEED_SCHEMA)
    lines = spark.createDataFrame(lines, READING_LINES_SCHEMA)
    for _ in range(2):
        history.load_history(readings, lines, feed, scratch)
        assert spark.read.parquet(f"{scratch}/readings").count() == 3
        assert spark.read.parquet(f"{scratch}/quarantine").count() == 4
    found = {(r.reading_id, r.source, r.report_id) for r in history.read_history(spark, scratch).collect()}
    assert found == {(1, "table", "table"), (2, "file", "file"), (3, "feed", "feed")}


def test_consolidated_readings_hold_every_stored_reading_once(spark, odd_dir):
    found = history.consolidated_readings(spark, odd_dir).toPandas()
    stored = spark.read.parquet(f"{odd_dir}/traffic_readings.parquet").select("reading_id").distinct().toPandas()
    assert found["reading_id"].is_unique
    assert set(found.loc[found["source"] == "table", "reading_id"]) == set(stored["reading_id"])


def test_episodes_end_at_gaps_and_normal_speeds(spark):
    def row(i, minute, speed, vehicles=1.0):
        return (i, "1", "OK", 60.0, speed, 0, 0.0, vehicles, NOON + dt.timedelta(minutes=minute))

    speeds = [(0, 10.0), (30, 20.0), (61, 10.0), (65, 90.0), (70, 10.0)] + [(100 + i, 90.0) for i in range(10)]
    rows = [row(i, minute, speed) for i, (minute, speed) in enumerate(speeds)]
    rows += [rows[0], row(99, 66, 1.0, 0.0)]  # a copy, and a reading without vehicles
    found = episodes(spark.createDataFrame(rows, READINGS_SCHEMA)).orderBy("started_at").collect()
    assert [(r.intervals, r.lowest_speed, r.vehicle_count_sum) for r in found] == [(2, 10.0, 2.0), (1, 10.0, 1.0), (1, 10.0, 1.0)]
    assert (found[0].ended_at - found[0].started_at).total_seconds() == 1800


def test_regression_from_raw_files_recovers_the_weights(spark, sf_small):
    row = raw_files.regression_from_raw_files(spark, sf_small).first()
    assert row.n > 0
    assert abs(row.weight_avg_measured_time - 3.55) < 3e-6 and abs(row.weight_avg_speed - 6.22) < 6e-6
    assert abs(row.intercept) < 1e-6
