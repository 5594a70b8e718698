"""Every streaming job, run to completion over the stored feed, equals its reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from roadlens.streaming import jobs
from tests.oracle import assert_matches_sql

SQL_DIR = Path(jobs.__file__).parent
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("name", CASES)
def test_stream_job_matches_sql(spark, sf_mid, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert_matches_sql(df, (SQL_DIR / f"{name}.sql").read_text(), sf_mid, rel=1e-6)


ODD_CASES = [
    "stream_congestion_alerts",
    "stream_traffic_monitor",
    "stream_enriched",
    "stream_event_time_street_windows",
    "latest_reading_per_segment",
    "stream_area_summaries",
]
