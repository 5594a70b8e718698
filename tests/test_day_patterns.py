"""Day patterns against SQL, and their groups against what planted and real patterns allow."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.clustering import KMeansModel

from roadlens.operators.patterns import day_patterns, fit_groups, place
from roadlens.plans.day_patterns import segment_day_patterns
from tests.oracle import assert_matches_sql

PATTERNS = """
WITH once AS (
  SELECT DISTINCT ON (reading_id) report_id, hour(observed_at AT TIME ZONE 'UTC') AS hour, vehicle_count
  FROM traffic_readings WHERE observed_at IS NOT NULL AND vehicle_count IS NOT NULL
),
means AS (SELECT report_id, hour, avg(vehicle_count) AS mean FROM once GROUP BY ALL),
whole AS (SELECT report_id, sum(mean) AS total FROM means GROUP BY report_id HAVING count(*) = 24 AND sum(mean) > 0)
SELECT report_id, hour, mean / total AS share FROM means JOIN whole USING (report_id)
"""


def test_patterns_and_groups_of_stored_readings(spark, sf_mid):
    found = segment_day_patterns(spark, sf_mid)
    shares = found.selectExpr("report_id", "posexplode(pattern) AS (hour, share)")
    assert_matches_sql(shares, PATTERNS, sf_mid)
    rows = found.collect()
    points, groups = np.array([r.pattern for r in rows]), np.array([r.pattern_group for r in rows])
    assert set(groups) == {1, 2, 3, 4, 5}
    means = np.array([points[groups == g].mean(axis=0) for g in range(1, 6)])
    nearest = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != groups).mean() <= 0.01
    assert _spread(points, means) <= 1.05 * min(_spread(points, _plain_means(points, seed)) for seed in range(100))


def _spread(points, means):
    return ((points[:, None] - means) ** 2).sum(axis=2).min(axis=1).sum()


def _plain_means(points, seed):
    means = points[np.random.default_rng(seed).choice(len(points), 5, replace=False)]
    for _ in range(30):
        own = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([points[own == g].mean(axis=0) if (own == g).any() else means[g] for g in range(5)])
    return means


def _readings(spark, peaks):
    """Made-up readings of one day: ten vehicles an hour, and a hundred at the segment's peak."""
    start = dt.datetime(2026, 3, 2)
    rows = [(i * 24 + h, f"s{i}", start + dt.timedelta(hours=h), 100.0 if h == peak else 10.0) for i, peak in enumerate(peaks) for h in range(24)]
    return spark.createDataFrame(rows, "reading_id long, report_id string, observed_at timestamp, vehicle_count double")


def test_planted_groups_and_a_new_segment(spark, scratch):
    peaks = [1, 7, 12, 17, 22] * 6
    patterns = day_patterns(_readings(spark, peaks))
    model = fit_groups(patterns)
    model.save(f"{scratch}/groups")
    group = {r.report_id: r.pattern_group for r in place(patterns, model).collect()}
    assert len({(peak, group[f"s{i}"]) for i, peak in enumerate(peaks)}) == len(set(group.values())) == 5
    new = place(day_patterns(_readings(spark, [17])), KMeansModel.load(f"{scratch}/groups")).first()
    assert new.pattern_group == group["s3"]


def test_few_or_no_patterns(spark):
    patterns = day_patterns(_readings(spark, [7, 17, 17]))
    group = {r.report_id: r.pattern_group for r in place(patterns, fit_groups(patterns)).collect()}
    assert group["s0"] != group["s1"] == group["s2"]
    one = day_patterns(_readings(spark, [7, 7]))
    assert [r.pattern_group for r in place(one, fit_groups(one)).collect()] == [1, 1]
    assert fit_groups(day_patterns(_readings(spark, [7]).where("report_id = ''"))) is None
