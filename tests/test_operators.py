"""Rankings, sketches, components and dedup against brute-force answers on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from roadlens.operators import graph, ranking, sketches
from roadlens.streaming import dedup


def test_positions_match_a_sorted_list(spark):
    rnd = random.Random(7)
    rows = [(f"street {i:04d}", float(rnd.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "street string, peak double").repartition(13)
    got = ranking.positions(df, [F.desc("peak"), F.asc("street")]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 501))
    assert [(r.street, r.peak) for r in by_pos] == expected


def test_top_k_and_per_group_top_k(spark):
    rows = [("c1", "a", 5.0), ("c1", "b", 5.0), ("c1", "c", 9.0), ("c1", "d", 1.0), ("c2", "x", 2.0)]
    df = spark.createDataFrame(rows, "city string, street string, v double")
    top = [(r.position, r.street) for r in ranking.top_k(df, 2, [F.desc("v"), F.asc("street")]).collect()]
    assert sorted(top) == [(1, "c"), (2, "a")]
    per_city = ranking.positions_within(df, ["city"], [F.desc("v"), F.asc("street")], k=3).collect()
    assert sorted((r.city, r.position, r.street) for r in per_city) == [
        ("c1", 1, "c"), ("c1", 2, "a"), ("c1", 3, "b"), ("c2", 1, "x"),
    ]


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    names = [f"S{i:03d}" for i in range(120)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(90)]
    seg_rows = [(str(i), a, 56.5, 10.5, "C", b, 56.6, 10.6, "C") for i, (a, b) in enumerate(edges)]
    seg_rows += [("x1", "", 56.5, 10.5, "C", "S000", 56.6, 10.6, "C"), ("x2", None, 56.5, 10.5, "C", "Lone", 56.6, 10.6, "C")]
    seg = spark.createDataFrame(
        seg_rows,
        "report_id string, street_1 string, lat_1 double, lon_1 double, city_1 string, "
        "street_2 string, lat_2 double, lon_2 double, city_2 string",
    )
    got = {r.street: r.component for r in graph.connected_components(*graph.street_graph(seg)).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = {a for a, b in edges} | {b for a, b in edges} | {"Lone"}
    for n in nodes:
        find(n)
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(members[find(n)]) for n in nodes}
    assert got == expected


def test_speed_quantiles_within_rank_error(spark):
    rnd = random.Random(11)
    # Made-up readings: a hot street over two segments, a one-segment street with
    # three values, a segment listed twice and a NULL speed.
    readings = [("1", float(rnd.randint(0, 150))) for _ in range(2000)]
    readings += [("2", float(rnd.randint(0, 150))) for _ in range(1500)]
    readings += [("3", v) for v in (5.0, 1.0, 9.0)] + [("3", None)]
    rd = spark.createDataFrame(readings, "report_id string, avg_speed double")
    seg = spark.createDataFrame(
        [("1", "hot", "hot"), ("2", "hot", "hot"), ("3", "small", "small"), ("3", "small", "small")],
        "report_id string, street_1 string, street_2 string",
    )
    expected_values = {
        "hot": [v for r, v in readings if r in ("1", "2")],
        "small": [v for r, v in readings if r == "3" and v is not None] * 2,
    }
    for r in sketches.speed_quantiles(rd, seg).collect():
        values = sorted(expected_values[r.street])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.speed_p50), (0.9, r.speed_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_heavy_hitters_are_exact(spark):
    rows = [("hot",)] * 400 + [(f"id{i}",) for i in range(300)] + [("warm",)] * 10
    df = spark.createDataFrame(rows, "report_id string")
    got = {r.report_id: r.approx_rows for r in sketches.heavy_hitters(df, 0.01).collect()}
    assert got == {"hot": 400, "warm": 10}


def _brute_dedup(rows):
    kept, last = [], {}
    for mid, value, at in sorted(rows, key=lambda r: (r[2], r[0])):
        prev = last.get(value)
        if prev is None or (at - prev).total_seconds() > 600:
            kept.append(mid)
        last[value] = at
    return sorted(kept)


def test_dedup_batch_rule_matches_brute_force(spark):
    t0 = dt.datetime(2026, 5, 30)
    # Made-up payloads: a chain 0, 8, 16 minutes (all but the first are redeliveries),
    # copies exactly 10 minutes apart, a tie on arrival time, and junk repeated far apart.
    rows = [
        (1, "a", t0), (2, "a", t0 + dt.timedelta(minutes=8)), (3, "a", t0 + dt.timedelta(minutes=16)),
        (4, "b", t0), (5, "b", t0 + dt.timedelta(minutes=10)), (6, "b", t0 + dt.timedelta(minutes=20, seconds=1)),
        (7, "c", t0 + dt.timedelta(minutes=3)), (8, "c", t0 + dt.timedelta(minutes=3)),
        (9, "", t0), (10, "", t0 + dt.timedelta(hours=2)),
    ]
    rnd = random.Random(5)
    rows += [(100 + i, f"p{rnd.randint(0, 5)}", t0 + dt.timedelta(seconds=rnd.randint(0, 7200))) for i in range(200)]
    df = spark.createDataFrame(rows, "message_id long, value string, arrived_at timestamp")
    got = sorted(r.message_id for r in dedup.drop_redeliveries(df).collect())
    assert got == _brute_dedup(rows)


def test_dedup_stream_matches_batch_rule(spark, scratch):
    t0 = dt.datetime(2026, 5, 30)
    rnd = random.Random(9)
    rows = [(i, f"p{rnd.randint(0, 8)}", t0 + dt.timedelta(seconds=rnd.randint(0, 10800))) for i in range(400)]
    df = spark.createDataFrame(rows, "message_id long, value string, arrived_at timestamp")
    df.write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/feed")
    dedup.start_dedup(stream, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    kept = dedup.kept_messages(spark, f"{scratch}/out")
    assert sorted(r.message_id for r in kept.collect()) == _brute_dedup(rows)
