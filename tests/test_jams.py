"""Traffic jams on made-up episodes, against linking every pair of them."""

from __future__ import annotations

import datetime as dt
import random

from roadlens.operators.jams import jams

T0 = dt.datetime(2026, 3, 1, 22, 0, 0)
EPISODES = "report_id string, started_at timestamp, ended_at timestamp, vehicle_count_sum double"
SEGMENTS = "report_id string, street_1 string, city_1 string, street_2 string, city_2 string"


def _found(spark, episodes, segments):
    rows = [(r, T0 + dt.timedelta(minutes=a), T0 + dt.timedelta(minutes=b), v) for r, a, b, v in episodes]
    out = jams(spark.createDataFrame(rows, EPISODES), spark.createDataFrame(segments, SEGMENTS)).collect()
    minutes = lambda t: int((t - T0).total_seconds() // 60)
    return sorted((r.report_id, minutes(r.started_at), minutes(r.ended_at), r.segments, r.episodes, r.vehicle_count_sum) for r in out)


def _by_pairs(episodes, segments):
    places = {}
    for r, *ends in segments:
        places.setdefault(r, set()).update(p for p in (tuple(ends[:2]), tuple(ends[2:])) if all(p))
    jam = list(range(len(episodes)))
    for i, (r, a, b, _) in enumerate(episodes):
        for j, (s, c, d, _) in enumerate(episodes[:i]):
            if places.get(r, set()) & places.get(s, set()) and a <= d + 30 and c <= b + 30:
                jam = [jam[i] if x == jam[j] else x for x in jam]
    out = []
    for label in set(jam):
        own = [e for e, x in zip(episodes, jam) if x == label]
        start, first = min((a, r) for r, a, _, _ in own)
        out.append((first, start, max(e[2] for e in own), len({e[0] for e in own}), len(own), sum(e[3] for e in own)))
    return sorted(out)


def test_a_jam_spreads_over_places_and_midnight(spark):
    segments = [("a", "Main", "X", "Main", "X"), ("b", "Main", "X", "Side", "X"), ("c", "Side", "X", None, "X"), ("d", "Main", "Y", "", "Y")]
    episodes = [("a", 0, 60, 1.0), ("b", 90, 125, 2.0), ("c", 155, 160, 4.0), ("d", 0, 200, 8.0), ("a", 156, 160, 16.0), ("lost", 0, 5, 32.0)]
    assert _found(spark, episodes, segments) == [("a", 0, 160, 3, 3, 7.0), ("a", 156, 160, 1, 1, 16.0), ("d", 0, 200, 1, 1, 8.0), ("lost", 0, 5, 1, 1, 32.0)]


def test_no_episodes(spark):
    assert _found(spark, [], [("a", "Main", "X", "Main", "X")]) == []


def test_random_episodes_equal_linking_all_pairs(spark):
    chance = random.Random(5)
    street = lambda: chance.choice(["s1", "s2", "s3", "s4", "s5", "s6", "", None])
    segments = [(f"r{i % 25}", street(), "X", street(), chance.choice("XY")) for i in range(30)]
    starts = sorted({(f"r{chance.randrange(27)}", chance.randrange(0, 4000, 5)) for _ in range(160)})
    episodes = [(r, a, a + chance.choice([0, 5, 20, 90]), 1.0) for r, a in starts]
    expected = _by_pairs(episodes, segments)
    assert 10 < len(expected) < len(episodes)
    assert _found(spark, episodes, segments + segments[:5]) == expected
