"""The stream monitor on hand-built micro-batches: values, replays and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadlens.sources.feed import feed_stream
from roadlens.streaming import monitor, store
from tests.fixtures import READING_LINES, segments_df

FEED_SCHEMA = "message_id long, topic string, kafka_partition int, msg_offset long, value string, arrived_at timestamp"
T0 = dt.datetime(2026, 5, 30, 0, 0, 0)
# Readings 1-6 arrive in the first 10-second batch, 7 in the second, 8 in the third.
ARRIVALS = [1, 2, 3, 4, 5, 6, 11, 21]


def _stage_feed(spark, folder):
    """Write the made-up feed as three files, one per 10-second batch, oldest first."""
    rows = [
        (i + 1, "readings", 0, i, json.dumps(line + "\n"), T0 + dt.timedelta(seconds=s))
        for i, (line, s) in enumerate(zip(READING_LINES, ARRIVALS))
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    for k, (lo, hi) in enumerate([(0, 10), (10, 20), (20, 30)]):
        part = df.where((F.col("arrived_at") >= T0 + dt.timedelta(seconds=lo)) & (F.col("arrived_at") < T0 + dt.timedelta(seconds=hi)))
        part.coalesce(1).write.parquet(f"{folder}/batch-{k}")
    return f"{folder}/batch-*"


ALL = (*monitor.TABLES, "groups", "count_int", "aggregated", "folded", "keyed_compat")


def _run(spark, feed_glob, out, checkpoint, max_files=None, tables=ALL):
    q = monitor.start_monitor(
        feed_stream(spark, feed_glob, max_files),
        segments_df(spark),
        out,
        checkpoint,
        trigger={"availableNow": True},
        tables=tables,
    )
    q.awaitTermination()
    return q


@pytest.fixture()
def staged(spark, scratch):
    return _stage_feed(spark, f"{scratch}/feed"), scratch


def test_batches_in_default_and_compat_mode(spark, staged):
    feed, scratch = staged
    out = f"{scratch}/out"
    _run(spark, feed, out, f"{scratch}/ck")
    counts = {r.batch_start.second: r.n for r in monitor.read_result(spark, out, "count").collect()}
    assert counts == {0: 5, 20: 0}
    default = {r.batch_start.second: r for r in monitor.batch_summary(monitor.read_result(spark, out, "groups")).collect()}
    compat = {r.batch_start.second: r for r in monitor.batch_summary(monitor.read_result(spark, out, "groups"), compat=True).collect()}
    b0 = compat[0]
    assert (b0.avg_measured_time_avg, b0.avg_speed_avg, b0.vehicle_count_avg) == pytest.approx((184, 38, 6.4))
    assert (b0.avg_measured_time_min, b0.avg_speed_min, b0.vehicle_count_min) == (40, 10, 2)
    assert (b0.avg_measured_time_max, b0.avg_speed_max, b0.vehicle_count_max) == (600, 80, 12)
    b2 = compat[20]
    assert (b2.n, b2.avg_speed_avg, b2.avg_speed_min, b2.avg_speed_max) == (0, 0, 500, 0)
    assert default[20].avg_speed_avg is None and default[20].avg_speed_min is None
    keyed = monitor.read_result(spark, out, "keyed")
    assert keyed.count() == 54
    assert keyed.where(F.col("batch_start").cast("string").endswith(":20")).count() == 0


def test_rankings_per_batch(spark, staged):
    feed, scratch = staged
    out = f"{scratch}/out"
    _run(spark, feed, out, f"{scratch}/ck")
    streets = [(r.position, r.street, r.vehicle_count_max) for r in monitor.read_result(spark, out, "street_ranking").orderBy("position").collect()]
    cities = [(r.position, r.city) for r in monitor.read_result(spark, out, "city_ranking").orderBy("position").collect()]
    assert streets == [(1, "Nørre Alle", 8.0), (2, "Coast Road", 6.0), (3, "Long Lane", 2.0)]
    assert cities == [(1, "Alby"), (2, "Borup"), (3, "Corby")]


def test_replayed_batch_leaves_one_copy(spark, staged):
    feed, scratch = staged
    out = f"{scratch}/out"
    _run(spark, feed, out, f"{scratch}/ck")
    before = monitor.read_result(spark, out, "monitor").collect()
    raw = spark.read.parquet(f"{out}/monitor")
    first = raw.agg(F.min("epoch")).first()[0]
    raw_rows = raw.drop("epoch", "period")
    rows = spark.createDataFrame(raw.where(F.col("epoch") == first).select(*raw_rows.columns).collect(), raw_rows.schema)
    store.write_batch(rows, f"{out}/monitor", first)
    store.write_batch(rows, f"{out}/monitor", first + 100)
    after = monitor.read_result(spark, out, "monitor")
    assert after.count() == len(before)
    assert after.select("id").distinct().count() == len(before)


def test_restart_from_checkpoint_equals_uninterrupted_run(spark, staged):
    feed, scratch = staged
    _run(spark, feed, f"{scratch}/whole", f"{scratch}/ck-whole", max_files=1)
    expected = sorted(monitor.read_result(spark, f"{scratch}/whole", "monitor").drop("id").collect(), key=str)

    first = monitor.start_monitor(
        feed_stream(spark, feed, 1), segments_df(spark), f"{scratch}/split", f"{scratch}/ck-split",
        trigger={"processingTime": "1 second"},
    )
    deadline = dt.datetime.now() + dt.timedelta(seconds=60)
    while dt.datetime.now() < deadline and not any(p["numInputRows"] for p in first.recentProgress):
        first.awaitTermination(0.5)
    first.stop()
    partial = spark.read.parquet(f"{scratch}/split/monitor").select("epoch").distinct().count()
    assert partial >= 1
    _run(spark, feed, f"{scratch}/split", f"{scratch}/ck-split", max_files=1)
    got = sorted(monitor.read_result(spark, f"{scratch}/split", "monitor").drop("id").collect(), key=str)
    assert got == expected


def test_sink_writes_only_the_tables_asked_for(spark, staged):
    feed, scratch = staged
    written = []

    def write(rows, path, batch_id):
        written.append((path.rsplit("/", 1)[-1], rows.count()))

    q = monitor.start_monitor(
        feed_stream(spark, feed), segments_df(spark), f"{scratch}/o", f"{scratch}/ck",
        trigger={"availableNow": True}, tables=["count", "keyed"], write=write,
    )
    q.awaitTermination()
    assert dict(written) == {"count": 2, "keyed": 54}


def test_legacy_tables_and_quarantine(spark, staged):
    feed, scratch = staged
    out = f"{scratch}/out"
    junk = [(99, "readings", 1, 0, "made-up junk", T0)]
    spark.createDataFrame(junk, FEED_SCHEMA).write.parquet(feed.replace("*", "junk"))
    _run(spark, feed, out, f"{scratch}/ck")
    read = lambda table: monitor.read_result(spark, out, table)
    assert [r.message_id for r in read("quarantine").collect()] == [99]
    assert dict(read("count_int").dtypes)["n"] == "int"
    for table in ("aggregated", "folded"):
        assert {t for c, t in read(table).dtypes if c not in ("id", "batch_start")} == {"float"}
    keyed = read("keyed_compat").collect()
    assert len({r.id for r in keyed}) == 54 and not any(":" in r.id for r in keyed)


def test_a_partition_read_late_adds_to_its_batches(spark, scratch):
    """Five minutes of one partition are read after the other has reached its tenth minute."""
    line = READING_LINES[0] + "\n"
    early = [(i, "readings", 0, i, line, T0 + dt.timedelta(seconds=10 * i)) for i in range(60)]
    late = [(100 + i, "readings", 1, i, line, T0 + dt.timedelta(seconds=5 + 10 * i)) for i in range(30)]
    for k, rows in enumerate((early, late)):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/part-{k}")
    segments = segments_df(spark)
    _run(spark, f"{scratch}/feed/part-*", f"{scratch}/out", f"{scratch}/ck", max_files=1, tables=["monitor", "count"])
    _run(spark, f"{scratch}/feed/part-*", f"{scratch}/once", f"{scratch}/ck1", tables=["monitor", "count"])
    several, once = (
        {(r.batch_start, r.key, r.metric): r.value for r in monitor.read_result(spark, f"{scratch}/{run}", "monitor").collect()}
        for run in ("out", "once")
    )
    assert several == once
    copies = segments.where(F.col("report_id") == line.strip().rsplit(",", 1)[-1]).count()
    assert monitor.read_result(spark, f"{scratch}/out", "count").agg(F.sum("n")).first()[0] == 90 * copies


def test_an_old_result_delivered_again_brings_no_old_value_back(spark, scratch):
    rows = lambda value, version: spark.createDataFrame([("a", value, version)], "id string, value int, version long")
    assert store.read_latest(spark, f"{scratch}/t", rows(0, 0).schema).count() == 0
    for value, version, epoch in ((1, 1, 0), (2, 2, 1), (1, 1, 2)):
        store.write_batch(rows(value, version), f"{scratch}/t", epoch)
    assert [r.value for r in store.read_latest(spark, f"{scratch}/t", rows(0, 0).schema).collect()] == [2]
