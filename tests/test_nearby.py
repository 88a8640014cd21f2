"""Fires grouped by distance and time against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

from tablecraft.operators import nearby


def _groups(points: list[tuple], km: float, hours: float) -> set[frozenset]:
    """Connected sets of ``(id, latitude, longitude, time)`` found pair by pair."""
    def linked(p, q):
        a, b, c, d = (math.radians(v) for v in (p[1], p[2], q[1], q[2]))
        h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h))) <= km and abs(p[3] - q[3]) <= dt.timedelta(hours=hours)

    left, out = {p[0]: p for p in points}, set()
    while left:
        _, first = left.popitem()
        reached, group = [first], {first[0]}
        while reached:
            near = [p for p in left.values() if linked(reached[-1], p)]
            reached.pop()
            for p in near:
                group.add(left.pop(p[0])[0])
            reached += near
        out.add(frozenset(group))
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    dice = random.Random(4)
    start = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up places: an ordinary one, the 180th meridian, both poles, and one spot with many observations.
    centres = [(45.0, 7.0, .4, 120), (10.0, 180.0, .3, 90), (89.9, 0.0, .1, 60), (-89.95, 50.0, .1, 60), (0.0, 0.0, .05, 250)]
    points = []
    for lat, lon, spread, n in centres:
        for _ in range(n):
            x = lon + dice.uniform(-spread, spread) / max(0.02, math.cos(math.radians(lat)))
            points.append((len(points), min(90.0, max(-90.0, lat + dice.uniform(-spread, spread))), (x + 180) % 360 - 180,
                           start + dt.timedelta(minutes=dice.randint(0, 9000))))
    points += [(len(points) + k, *points[k][1:]) for k in range(20)]
    rows = spark.createDataFrame(points, "n long, latitude double, longitude double, at timestamp").repartition(6)
    monkeypatch.setattr(nearby, "_PART", 7)
    for km, hours in ((5, 24), (2, 6), (40, 3)):
        found: dict = {}
        for r in nearby.nearby_groups(rows, km, hours).collect():
            found.setdefault(r.group, set()).add(r.n)
        assert {frozenset(g) for g in found.values()} == _groups(points, km, hours)


def test_no_table_is_sent_whole_to_all_tasks(spark):
    rows = spark.range(9).selectExpr("id / 9 AS latitude", "id / 9 AS longitude", "timestamp_seconds(id) AS at")
    plan = nearby.nearby_groups(rows, 5, 24)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_rows_without_place_stand_alone(spark):
    start = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1.0, 1.0, start, "a"), (1.0, 1.0, start, "b"), (None, 1.0, start, "c"), (None, 1.0, start, "d"), (1.0, 1.0, None, "e")]
    got = nearby.nearby_groups(spark.createDataFrame(rows, "latitude double, longitude double, at timestamp, GROUP string"), 5, 24)
    assert got.columns == ["latitude", "longitude", "at", "group"]
    assert len({r.group for r in got.collect()}) == 4 and got.count() == 5
