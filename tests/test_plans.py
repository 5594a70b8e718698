"""Plan shape: no Python evaluation, a broadcast join for segments, filters in the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadlens.plans import batch, ingest


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


# Helpers that take no data folder, jobs that store results on the way, and the one job
# that needs Python: Spark has no function for Unicode's composed form (NFC).
NOT_TESTED = {"joined_readings", "joined_partials", "write_traffic_report", "read_traffic_report", "street_junction_components", "street_name_spellings"}
BATCH_JOBS = [
    name
    for name in dir(batch)
    if not name.startswith("_")
    and callable(getattr(batch, name))
    and getattr(getattr(batch, name), "__module__", "") == batch.__name__
    and name not in NOT_TESTED
]


@pytest.mark.parametrize("name", BATCH_JOBS + ["reading_line_rejects", "feed_message_rejects", "late_feed_messages"])
def test_no_python_evaluation(spark, sf_small, name):
    job = getattr(batch, name, None) or getattr(ingest, name)
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_segments_are_broadcast(spark, sf_small):
    plan = _plan(batch.enriched_readings(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_rectangle_reaches_the_scan(spark, sf_small):
    plan = _plan(batch.region_summary(spark, sf_small), "formatted")
    assert "GreaterThan(lat_1,56.0)" in plan and "LessThan(lon_2,11.0)" in plan


def test_projection_is_pruned(spark, sf_small):
    plan = _plan(batch.street_stats(spark, sf_small))
    assert "median_measured_time" not in plan and "ext_id" not in plan


def test_payload_is_decoded_once_per_row(spark, sf_small):
    plan = _plan(ingest.late_feed_messages(spark, sf_small))
    assert plan.count("parseJson") == 1
