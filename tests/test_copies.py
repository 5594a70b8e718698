"""Readings are dealt over tasks by their number before they are grouped, so that no task holds too many."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.operators import copies, delays, quality, timeseries
from roadlens.plans import daily_model, history
from roadlens.sources.tables import read_readings
from tests.fixtures import readings_df, segments_df


@pytest.fixture()
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(copies, "ROWS", 1)


def test_first_copies_of_the_history(spark, few_rows_a_task):
    rows = readings_df(spark).withColumn("origin", history._origin("table"))
    found = history.first_copies(rows.union(rows))
    assert found.rdd.getNumPartitions() == 16 and found.count() == 8


def test_readings_that_a_daily_model_learns_from(spark, few_rows_a_task, sf_small):
    rows = read_readings(spark, sf_small).limit(30)
    assert daily_model.usable(rows.union(rows)).rdd.getNumPartitions() == 60


def test_daily_coverage(spark, few_rows_a_task, sf_small):
    rows = read_readings(spark, sf_small).limit(30)
    assert timeseries.segment_daily_coverage(rows).rdd.getNumPartitions() == 30


def test_duplicate_rows(spark, few_rows_a_task):
    rows = readings_df(spark)
    found = quality.duplicate_rows(rows.union(rows))
    assert found.rdd.getNumPartitions() == 16
    assert {tuple(r)[::2] for r in found.collect()} == {(i, 2) for i in range(1, 9)}


def test_hours_lost_group_dealt_readings(spark, few_rows_a_task, capsys):
    delays.hours_lost(readings_df(spark), segments_df(spark)).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_once(spark, few_rows_a_task):
    rows = readings_df(spark)
    found = copies.once(rows.union(rows), F.col("vehicle_count") > 0, "report_id")
    assert found.columns == ["reading_id", "report_id"] and found.rdd.getNumPartitions() == 16
    assert sorted(r.reading_id for r in found.collect()) == [1, 3, 4, 5, 6, 8]
