"""The result store over a long history: hours read, snapshots, crashes and replays."""

from __future__ import annotations

import datetime as dt
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadlens.streaming import monitor, store
from tests.fixtures import READING_LINES, segments_df

ROWS = "id string, batch_start timestamp, value long, version long"
T0 = dt.datetime(2026, 5, 30)
HOUR = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600


def batch(spark, *rows):
    """Made-up results (id, hour, value, version)."""
    return spark.createDataFrame([(i, T0 + dt.timedelta(hours=h), v, n) for i, h, v, n in rows], ROWS)


def content(spark, path, hours=None):
    return sorted((r.id, r.value) for r in store.read_latest(spark, path, ROWS, hours).collect())


def test_a_snapshot_counts_only_when_whole(spark, scratch):
    path = f"{scratch}/t"
    for epoch in range(4):
        store.write_batch(batch(spark, ("a", 0, epoch, epoch), (f"b{epoch}", 1, epoch, 1)), path, epoch)
    before = content(spark, path)
    assert store.compact(spark, path, ROWS, store.latest, before=3, least=3) == [HOUR, HOUR + 1]
    assert content(spark, path) == before == [("a", 3), ("b0", 0), ("b1", 1), ("b2", 2), ("b3", 3)]
    snapshots, batches = store.live_folders(spark, path)
    assert set(snapshots) == {HOUR, HOUR + 1} and batches == {HOUR: [3], HOUR + 1: [3]}
    # A later merge stopped half-way: rows are there, the mark of completion is not.
    torn = Path(path, store.SNAPSHOTS, str(HOUR), "000000000003-broken")
    shutil.copytree(Path(path, store.SNAPSHOTS, str(HOUR), snapshots[HOUR]), torn, ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    assert content(spark, path) == before
    # Batches delivered again, one that the snapshot covers and one that it does not.
    for epoch in (1, 3):
        store.write_batch(batch(spark, ("a", 0, epoch, epoch), (f"b{epoch}", 1, epoch, 1)), path, epoch)
    assert content(spark, path) == before
    assert content(spark, path, [HOUR]) == [("a", 3)]
    assert store.compact(spark, path, ROWS, store.latest, before=3, least=1) == []


def test_no_table_yet(spark, scratch):
    assert content(spark, f"{scratch}/none") == [] and store.compact(spark, f"{scratch}/none", ROWS, store.latest, 9) == []


@pytest.fixture()
def long_history(spark, scratch):
    """The partial rows of a monitor after 1,000 triggers in 100 hours, laid out as the triggers leave them."""
    triggers = spark.range(1000).select(
        F.timestamp_seconds(F.lit(HOUR * 3600) + F.floor(F.col("id") / 10) * 3600 + F.col("id") % 10 * 10).alias("batch_start"),
        F.lit("batch").alias("level"), F.lit(1).cast("long").alias("seen"), F.lit(1).cast("long").alias("_n"), F.col("id").alias("epoch"),
    )
    rows = triggers.withColumn("period", store.hour_of(triggers)).repartition("period")
    rows.write.partitionBy("period", "epoch").parquet(f"{scratch}/out/{monitor.PARTIALS}")
    return f"{scratch}/out"


def test_a_trigger_reads_only_the_hours_it_touches(spark, long_history, monkeypatch):
    at = T0 + dt.timedelta(hours=7, seconds=5)
    messages = [(i, "t", 0, i, line, at) for i, line in enumerate(READING_LINES)]
    feed = spark.createDataFrame(messages, "message_id long, topic string, kafka_partition int, msg_offset long, value string, arrived_at timestamp")
    read = []
    kept = store.read_batches
    monkeypatch.setattr(store, "read_batches", lambda *args: read.append(kept(*args)) or read[-1])
    sink = monitor.MonitorSink(long_history, segments_df(spark), ("count",))
    for epoch in range(1000, 1003):
        sink(feed, epoch)
    hours = [{re.search(r"period=(\d+)", f)[1] for f in df.inputFiles()} for df in read]
    assert hours == [{str(HOUR + 7)}] * 3
    assert [len(df.inputFiles()) <= 10 + 3 * 8 for df in read] == [True] * 3
    counts = monitor.read_result(spark, long_history, "count").collect()
    assert [(r.batch_start, r.n) for r in counts] == [(T0 + dt.timedelta(hours=7), 1 + 3 * 5)]


def test_the_monitor_merges_busy_hours(spark, scratch, monkeypatch):
    monkeypatch.setattr(store.compact, "__defaults__", (None, 3))
    row = lambda i: (i, "t", 0, i, READING_LINES[0], T0 + dt.timedelta(seconds=i))
    schema = "message_id long, topic string, kafka_partition int, msg_offset long, value string, arrived_at timestamp"
    sink = monitor.MonitorSink(scratch, segments_df(spark), ("count", "monitor"))
    for epoch in range(8):
        sink(spark.createDataFrame([row(epoch), row(20)], schema), epoch)
    for table in (monitor.PARTIALS, "count", "monitor"):
        snapshots, batches = store.live_folders(spark, f"{scratch}/{table}")
        assert snapshots[HOUR].startswith("000000000005-") and batches == {HOUR: [6, 7]}
    assert {r.batch_start.second: r.n for r in monitor.read_result(spark, scratch, "count").collect()} == {0: 8, 20: 8}
