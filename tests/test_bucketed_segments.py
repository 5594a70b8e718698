"""A segment table stored in buckets: triggers of the monitor join it without shuffling it."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest

from roadlens.sources.feed import feed_stream
from roadlens.sources.tables import read_feed, read_segments, save_bucketed, table_path
from roadlens.streaming import monitor
from tests.oracle import assert_same_rows, rows_of

BUCKETS = 6


@pytest.fixture()
def bucketed(spark, sf_small):
    name = f"segments_{uuid.uuid4().hex}"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    yield save_bucketed(read_segments(spark, sf_small), name, "report_id", BUCKETS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.sql(f"DROP TABLE {name}")


def _above_segments(df) -> list[str]:
    """The plan's nodes between the join and the scan of the segments, by their indentation."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "street_1" in line)
    above, depth = [], len(lines[at]) - len(lines[at].lstrip(" :+-"))
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            above.append(line)
            depth = indent
        if "Join" in above[-1]:
            return above
    raise AssertionError("no join above the segments")


def test_segments_stay_where_they_are(spark, sf_small, bucketed):
    feed = read_feed(spark, sf_small)
    moved = monitor.batch_partials(feed, read_segments(spark, sf_small), ["street"])
    assert any("Exchange" in line for line in _above_segments(moved))
    still = monitor.batch_partials(feed, bucketed, ["street"], segment_buckets=BUCKETS)
    assert not any("Exchange" in line for line in _above_segments(still))


def test_results_are_the_same(spark, sf_small, bucketed, scratch):
    found = []
    for name, segments, buckets in (("plain", read_segments(spark, sf_small), None), ("bucketed", bucketed, BUCKETS)):
        query = monitor.start_monitor(
            feed_stream(spark, table_path(sf_small, "feed_messages")), segments, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint",
            trigger={"availableNow": True}, tables=["groups"], show_rankings=False, segment_buckets=buckets,
        )
        query.awaitTermination()
        rows = monitor.read_result(spark, f"{scratch}/{name}", "groups")
        found.append(rows_of(rows.toPandas(), rows.columns))
    assert len(found[0]) > 100
    assert_same_rows(found[1], found[0])
