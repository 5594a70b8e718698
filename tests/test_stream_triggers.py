"""Streams over several triggers and out of order: nothing dropped, nothing doubled."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.sources.feed import feed_stream
from roadlens.sources.tables import read_feed, read_readings, read_segments
from roadlens.streaming import alerts, dedup, feeds, jobs, silence
from tests.oracle import assert_matches_sql

SQL_DIR = Path(jobs.__file__).parent
DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def shuffled_feed(spark, sf_mid, tmp_path_factory):
    """The feed in four files of twelve hours, the second of which is read last."""
    folder = str(tmp_path_factory.mktemp("feed"))
    feed = read_feed(spark, sf_mid).withColumn("_part", F.ntile(4).over(Window.orderBy("arrived_at")))
    for place, part in enumerate((1, 3, 4, 2)):
        feed.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{place}")
    return f"{folder}/part-*"


def test_street_windows_with_a_part_read_late(spark, sf_mid, shuffled_feed, scratch):
    q = feeds.start_street_windows(
        feed_stream(spark, shuffled_feed, 1), read_segments(spark, sf_mid), f"{scratch}/out", f"{scratch}/ck", DRAIN
    )
    q.awaitTermination()
    result = feeds.street_windows(spark, f"{scratch}/out")
    assert_matches_sql(result, (SQL_DIR / "stream_event_time_street_windows.sql").read_text(), sf_mid, rel=1e-6)


def test_dedup_with_a_part_read_late(spark, sf_mid, shuffled_feed, scratch):
    dedup.start_dedup(feed_stream(spark, shuffled_feed, 1), f"{scratch}/out", f"{scratch}/ck", DRAIN).awaitTermination()
    result = dedup.kept_messages(spark, f"{scratch}/out")
    assert_matches_sql(result, (SQL_DIR / "stream_dedup_messages.sql").read_text(), sf_mid)


def test_silences_with_a_part_read_late(spark, sf_mid, shuffled_feed, scratch):
    silence.start_listening(feed_stream(spark, shuffled_feed, 1), f"{scratch}/out", f"{scratch}/ck", DRAIN).awaitTermination()
    result = silence.silences(spark, read_segments(spark, sf_mid), f"{scratch}/out")
    assert_matches_sql(result, (SQL_DIR / "stream_silent_segments.sql").read_text(), sf_mid)


def test_windows_close_by_what_was_read_not_by_sensor_clocks(spark, scratch):
    """A made-up sensor clock a day ahead closes no window; a partition that lags keeps them open."""
    start = dt.datetime(2026, 5, 30, 12)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    line = lambda stamp: f"OK,60,50,1,60,{stamp:%Y-%m-%dT%H:%M:%S},3,1,s1"
    rows = [(1, 0, line(at(1)), at(2)), (2, 0, line(at(24 * 60)), at(3)), (3, 0, line(at(5)), at(6)), (4, 0, "junk", at(90)), (5, 1, line(at(2)), at(4))]
    schema = "message_id long, topic string, kafka_partition int, msg_offset long, value string, arrived_at timestamp"
    feed = spark.createDataFrame([(i, "t", p, i, v, a) for i, p, v, a in rows], schema)
    segments = spark.createDataFrame([("s1", "Long Lane", "Long Lane")], "report_id string, street_1 string, street_2 string")
    for n, part in enumerate((feed.where("message_id < 5"), feed.where("message_id = 5"), feed.where("message_id = 4").withColumn("kafka_partition", F.lit(1)))):
        part.coalesce(1).write.parquet(f"{scratch}/feed/part-{n}")
        feeds.start_street_windows(feed_stream(spark, f"{scratch}/feed/part-*"), segments, f"{scratch}/out", f"{scratch}/ck", DRAIN, 2).awaitTermination()
        closed = [r.n for r in feeds.closed_street_windows(spark, f"{scratch}/out").collect()]
        assert closed == ([3] if n == 2 else [])
    assert sorted(r.n for r in feeds.street_windows(spark, f"{scratch}/out").collect()) == [1, 3]


def test_each_window_is_written_once_when_final(spark, sf_mid, scratch):
    """The feed in order in eight triggers, with a restart after each, and the last batch before a restart run again."""
    feed = read_feed(spark, sf_mid).withColumn("_part", F.ntile(8).over(Window.orderBy("arrived_at", "message_id"))).persist()
    segments, partitions = read_segments(spark, sf_mid), feed.select("kafka_partition").distinct().count()
    closed = {}
    for part in range(1, 9):
        feed.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{scratch}/feed/part-{part}")
        if part == 5:  # the batch was stored, but its end was not recorded
            Path(f"{scratch}/ck/commits/3").unlink()
            Path(f"{scratch}/ck/commits/.3.crc").unlink(missing_ok=True)
        stream = feed_stream(spark, f"{scratch}/feed/part-*", 1)
        feeds.start_street_windows(stream, segments, f"{scratch}/out", f"{scratch}/ck", DRAIN, partitions).awaitTermination()
        rows = feeds.closed_street_windows(spark, f"{scratch}/out").collect()
        now = {(r.window_start, r.street): tuple(r)[2:] for r in rows}
        assert len(now) == len(rows) and closed.items() <= now.items()
        closed = now
    assert len(closed) > 100
    assert_matches_sql(feeds.street_windows(spark, f"{scratch}/out"), (SQL_DIR / "stream_event_time_street_windows.sql").read_text(), sf_mid, rel=1e-6)


@pytest.mark.parametrize("name", ["stream_counts", "stream_traffic_monitor", "stream_dedup_messages", "stream_event_time_street_windows", "latest_reading_per_segment", "ingest_feed_messages", "stream_enriched", "stream_silent_segments"])
def test_an_empty_feed_gives_no_rows(spark, sf_small, name, tmp_path):
    for table in ("feed_messages", "road_segments"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    result = getattr(jobs, name)(spark, str(tmp_path))
    assert result.count() == 0 and result.columns == getattr(jobs, name)(spark, sf_small).columns


def test_alerts_over_many_triggers_and_a_restart(spark, sf_mid, scratch, monkeypatch):
    """Eight triggers, a restart after each, one of them processed again; the state is stored whole every third time."""
    monkeypatch.setattr(alerts, "FULL_STATE_EVERY", 3)
    feed = read_feed(spark, sf_mid).withColumn("_part", F.ntile(8).over(Window.orderBy("arrived_at", "message_id"))).persist()
    normal = alerts.normal_speeds(read_readings(spark, sf_mid)).persist()
    lasting = 0
    for part in range(1, 9):
        feed.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{scratch}/feed/part-{part}")
        for _ in range(2 if part == 5 else 1):
            alerts.start_alerts(feed_stream(spark, f"{scratch}/feed/part-*", 1), normal, f"{scratch}/out", f"{scratch}/ck", DRAIN).awaitTermination()
            if part == 5:  # as after a crash just before the trigger was committed
                for name in (f"{scratch}/ck/commits/4", f"{scratch}/ck/commits/.4.crc"):
                    Path(name).unlink(missing_ok=True)
        lasting += alerts.alerts(spark, f"{scratch}/out").where("cleared_at IS NULL").count()
    assert lasting > 0  # alerts are reported before they are cleared
    assert_matches_sql(alerts.alerts(spark, f"{scratch}/out"), (SQL_DIR / "stream_congestion_alerts.sql").read_text(), sf_mid)
    feed.unpersist()
    normal.unpersist()
