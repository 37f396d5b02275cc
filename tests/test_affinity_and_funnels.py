"""Common users, event chains and daily summaries against brute force over rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from activitylake.operators.affinity import top_partners
from activitylake.operators.funnels import with_steps_reached
from activitylake.plans import activities
from tests.conftest import duck_rows, tables


@pytest.mark.parametrize("light_items", [500, 12, 0])
def test_top_partners_match_counting_all_pairs(spark, light_items):
    rng = random.Random(light_items)
    items = [f"v{i}" for i in range(60)] + ["é", "日"]
    chosen = [(f"u{u}", i) for u in range(40) for i in rng.sample(items, rng.randrange(9))]
    chosen += [(f"heavy{u}", i) for u in range(5) for i in rng.sample(items, 35)]
    chosen += chosen[:30] + [(None, "v1"), ("u1", None), ("alone", "only")]
    common: Counter = Counter()
    for user in {u for u, _ in chosen if u}:
        common.update(permutations({i for u, i in chosen if u == user and i}, 2))
    expected = []
    for item in {i for i, _ in common}:
        others = sorted((-n, o.encode()) for (i, o), n in common.items() if i == item)[:7]
        expected += [(item, rank, o.decode(), -n) for rank, (n, o) in enumerate(others, 1)]
    frame = spark.createDataFrame(chosen, "who string, what string").repartition(4)
    got = top_partners(frame, "who", "what", 7, light_items=light_items)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_steps_reached_match_brute_force(spark):
    rng = random.Random(8)
    events = [(rng.choice("ab"), rng.randrange(-400, 400), rng.choice("xyz.")) for _ in range(500)]
    events = [(i, *e) for i, e in enumerate(events)]
    expected = {}
    for i, user, t, kind in events:
        if kind == "x":
            own = [(s, k) for _, u, s, k in events if u == user and t < s <= t + 5]
            second = [s for s, k in own if k == "y"]
            third = [s for s, k in own if k == "z" and second and s > min(second)]
            expected[i] = (len(second) > 0) + (len(third) > 0)
    frame = spark.createDataFrame(events, "id int, user string, t long, kind string").repartition(3)
    got = with_steps_reached(frame, "user", "t", [F.col("kind") == k for k in "xyz"], 5)
    assert got.columns == ["id", "user", "t", "kind", "reached"]
    assert {r.id: r.reached for r in got.collect()} == expected and set(expected.values()) == {0, 1, 2}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_rolling_users_are_close_to_the_exact_numbers(spark, scale):
    exact, _ = duck_rows(activities.ROLLING_ACTIVE_USERS_EXACT_SQL, tables(scale), ["activity_docs"])
    got = {(r.day, r.window_days): r.active_users for r in activities.rolling_active_users(spark, tables(scale)).collect()}
    assert got.keys() == {(day, n) for day, n, _ in exact}
    assert all(abs(got[day, n] - users) <= max(2, 0.03 * users) for day, n, users in exact)
