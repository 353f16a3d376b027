"""Clusters of new cases, against all zones of small made-up maps."""

from __future__ import annotations

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from epiframe.plans.hotspots import hotspots, recent_cases, strongest

DAY = dt.date(2020, 6, 1)


def distance(a, b):
    (x1, y1), (x2, y2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def best_zone(places, cases):
    people, total, ways = sum(p for p, _ in places.values()), sum(cases.values()), []
    for centre in places:
        for edge in places:
            reach = distance(places[centre][1], places[edge][1]) + 1e-9
            zone = sorted(k for k in places if distance(places[centre][1], places[k][1]) <= reach)
            pop, inside = sum(places[k][0] for k in zone), sum(cases[k] for k in zone)
            expected = total * pop / people
            if pop <= people / 2 and inside > expected * (1 + 1e-12):
                rest = total - inside
                score = inside * math.log(inside / expected) + (rest * math.log(rest / (total - expected)) if rest else 0)
                ways.append((-round(score, 7), len(zone), zone, inside, expected))
    return min(ways, default=None)


def test_strongest_zone_of_each_day(spark):
    rng = random.Random(8)
    # Two places share a centre, so they are always in a zone together.
    places = {f"p{i}": (rng.randint(1, 90) * 100.0, (rng.uniform(-85, -80), rng.uniform(30, 35))) for i in range(12)}
    places["p11"] = (500.0, places["p3"][1])
    days = {DAY + dt.timedelta(d): {k: float(rng.choice([0, 0, 1, 5, 60])) for k in places} for d in range(40)}
    days[DAY] = dict.fromkeys(places, 0.0)
    got = {r.date: r for r in hotspots(
        spark.createDataFrame([(d, k, v) for d, cases in days.items() for k, v in cases.items()], "date date, county string, new_cases double"),
        spark.createDataFrame([(k, p, *c) for k, (p, c) in places.items()], "county string, pop double, lon double, lat double")).collect()}
    assert DAY not in got and len(got) > 30
    for d, cases in days.items():
        expected = best_zone(places, cases)
        assert (expected is None) == (d not in got)
        if expected:
            assert got[d].counties == expected[2]
            assert (got[d].score, got[d].cases, got[d].expected) == pytest.approx((-expected[0], *expected[3:]), abs=1e-6)


def test_recent_cases_use_the_latest_count(spark):
    series = [(DAY, "a", 10), (DAY + dt.timedelta(5), "a", 30), (DAY + dt.timedelta(9), "a", 25), (DAY + dt.timedelta(9), "b", 4)]
    dates = spark.createDataFrame([(DAY + dt.timedelta(d),) for d in (3, 7, 9, 9)], "date date")
    got = recent_cases(spark.createDataFrame(series, "date date, county string, cases long"), dates,
                       spark.createDataFrame([("a",), ("b",), ("c",)], "county string")).collect()
    assert {(r.date.day - 1, r.county): r.new_cases for r in got} == {
        (3, "a"): 10, (7, "a"): 20, (9, "a"): 15, (3, "b"): 0, (7, "b"): 0, (9, "b"): 4, (3, "c"): 0, (7, "c"): 0, (9, "c"): 0}


def test_blocks_of_centres_find_the_same_zones(spark):
    rng = random.Random(5)
    places = {f"p{i:02}": (rng.randint(1, 90) * 100.0, (rng.uniform(-85, -80), rng.uniform(30, 35))) for i in range(11)}
    days = {DAY + dt.timedelta(d): {k: float(rng.choice([0, 1, 5, 60])) for k in places} for d in range(12)}
    tables = (spark.createDataFrame([(d, k, v) for d, cases in days.items() for k, v in cases.items()], "date date, county string, new_cases double"),
              spark.createDataFrame([(k, p, *c) for k, (p, c) in places.items()], "county string, pop double, lon double, lat double"))
    got = {r.date: r.counties for r in hotspots(*tables, centres=3, parts=2).collect()}
    assert got == {d: best[2] for d, cases in days.items() if (best := best_zone(places, cases))}


def test_memory_does_not_grow_with_pairs_of_places():
    n = 3000
    rng = np.random.default_rng(3)
    place = {"lon": [rng.uniform(-85, -80, n)], "lat": [rng.uniform(30, 35, n)], "pop": [rng.uniform(1, 9, n)], "first": [0], "last": [n]}
    days = pd.DataFrame({"date": [DAY], "nth": [np.arange(n)], "new_cases": [rng.integers(0, 9, n)]})
    tracemalloc.start()
    found = strongest(days, pd.DataFrame(place))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # One number for each pair would take 72 MB, and several are needed.
    assert len(found) == 1 and peak < 120e6
