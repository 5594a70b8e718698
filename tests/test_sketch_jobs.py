"""Approximate jobs against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import math

from roadlens.plans import batch
from tests.oracle import duck_frame

JOINED = """
WITH joined AS (
  SELECT r.*, s.street_1, s.street_2, s.city_1, s.city_2
  FROM traffic_readings r JOIN road_segments s ON r.report_id = s.report_id
)
"""


def test_speed_quantiles_within_one_percent_of_rank(spark, sf_mid):
    exact = duck_frame(
        JOINED + "SELECT street_1 AS street, list(avg_speed ORDER BY avg_speed) AS v FROM joined "
        "WHERE street_1 = street_2 AND avg_speed IS NOT NULL GROUP BY 1",
        sf_mid,
    )
    values = {row.street: list(row.v) for row in exact.itertuples()}
    got = batch.approx_street_speed_quantiles(spark, sf_mid).collect()
    assert {r.street for r in got} == set(values)
    for r in got:
        vals = values[r.street]
        n = len(vals)
        assert r.n == n
        for q, x in ((0.5, r.speed_p50), (0.9, r.speed_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == x]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.speed_p50 <= r.speed_p90


def test_distinct_segments_within_five_percent(spark, sf_mid):
    exact = duck_frame(
        JOINED + "SELECT city_1 AS city, count(DISTINCT report_id) AS segments FROM joined "
        "WHERE city_1 = city_2 GROUP BY 1",
        sf_mid,
    )
    want = {row.city: row.segments for row in exact.itertuples()}
    got = {r.city: r.segments for r in batch.approx_distinct_segments_per_city(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    for city, n in want.items():
        assert abs(got[city] - n) <= 0.05 * n
