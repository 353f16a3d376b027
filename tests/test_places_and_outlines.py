"""Points in outlines, thinned outlines, near-equal labels and renames, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from epiframe.operators.similar_text import possible_pieces, similar_pairs
from epiframe.operators.spatial import GRIDS, locate
from epiframe.plans import names, outlines

from .oracle import normalise


def star(rng, x, y, size, points):
    """A ring around a centre whose distance from it changes at random."""
    ring = []
    for i in range(points):
        turn, away = 2 * math.pi * i / points, size * rng.uniform(0.3, 1)
        ring.append([x + away * math.cos(turn), y + away * math.sin(turn)])
    return ring


def in_ring(ring, x, y):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_points_in_polygons_with_holes_and_parts(spark):
    rng = random.Random(1)
    polygons = []
    for doc in range(40):
        size = rng.choice([0.01, 0.3, 2, 30, GRIDS[-1] * 5])
        for _ in range(rng.randint(1, 3)):
            x, y = rng.uniform(-40, 40), rng.uniform(-40, 40)
            holes = [star(rng, x, y, size * 0.25, 7)] if rng.random() < 0.5 else []
            ring = star(rng, x, y, size, rng.randint(3, 30))
            polygons.append((doc, [ring + ring[:1] if rng.random() < 0.5 else ring, *holes]))
    near = [(round(p[0][0][0], 4) + rng.uniform(-0.1, 0.1), p[0][0][1] + rng.uniform(-0.1, 0.1)) for _, p in polygons]
    points = [(rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in range(500)] + near + [(1e9, 0.0)]
    expected = []
    for x, y in points:
        docs = {doc for doc, (outer, *holes) in polygons if in_ring(outer, x, y) and not any(in_ring(h, x, y) for h in holes)}
        expected += [(x, y, doc) for doc in docs or [None]]
    assert len(expected) > len(points) + 100 and any(doc is None for *_, doc in expected)
    odd = [(90, []), (91, [[]]), (92, None), (93, [[[None, 1.0], [2.0, None]]])]
    got = locate(spark.createDataFrame(points, "lon double, lat double"),
                 spark.createDataFrame(polygons + odd, "doc long, polygon array<array<array<double>>>"), ["doc"]).collect()
    assert normalise(map(tuple, got)) == normalise(expected)


def far_from(p, a, b):
    along = b - a
    return float(np.linalg.norm(p - a - np.clip((p - a) @ along / max(along @ along, 1e-300), 0, 1) * along))


def wanted(points, first, last, tolerance):
    """Vertices between two kept ones to keep, by the plain recursive rule."""
    distances = [far_from(points[i], points[first], points[last]) for i in range(first + 1, last)]
    if not distances or max(distances) <= tolerance:
        return []
    middle = first + 1 + distances.index(max(distances))
    return wanted(points, first, middle, tolerance) + [middle] + wanted(points, middle, last, tolerance)


@pytest.mark.parametrize("tolerance", [0.0, 0.05, 0.4, 9.0])
def test_thinned_rings(tolerance):
    rng = random.Random(2)
    for _ in range(30):
        ring = star(rng, 3, -5, 1, rng.randint(3, 200))
        points = np.array(ring + ring[:1])
        kept = outlines.needed_vertices(points, tolerance)
        expected = [0, *wanted(points, 0, len(points) - 1, tolerance), len(points) - 1]
        assert kept.tolist() == (expected if len(expected) >= 4 else list(range(len(points))))
        for a, b in itertools.pairwise(kept):
            assert all(far_from(points[i], points[a], points[b]) <= tolerance + 1e-12 for i in range(a + 1, b)) or len(expected) < 4


def test_thinned_outlines_keep_numbers_and_odd_rings(spark, odd_dir):
    square = [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    rings = spark.createDataFrame([(1, 0, square), (2, 0, []), (3, 0, None), (4, 1, [[1.0, None], [2.0, 2.0], None])],
                                  "doc_id long, ring int, positions array<array<double>>")
    got = sorted(tuple(r)[:3] for r in outlines.simplified(rings, 0.01).collect())
    assert got == [(1, 0, v) for v in (0, 2, 3, 4, 5)] + [(4, 1, v) for v in range(3)]
    from epiframe.plans.boundaries import county_boundary_vertices
    every, kept = ({tuple(r) for r in job(spark, odd_dir).collect()} for job in (county_boundary_vertices, outlines.simplified_outlines))
    assert kept < every and len(kept) < len(every) / 2


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_pairs(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randint(0, 9))) for _ in range(250)} | {"x" * 60, "x" * 58, "y" + "x" * 58}
    rows = [(g, t.upper() + "!", t) for t in texts for g in ("p", None) if rng.random() < 0.6]
    got = {tuple(r) for r in similar_pairs(spark.createDataFrame(rows, "g string, label string, text string"), ["g"], "label", "text").collect()}
    assert got == {(g, a, b, edits(s, t)) for (g, a, s), (h, b, t) in itertools.product(rows, rows) if g == h and a < b and edits(s, t) <= 2}


@pytest.mark.parametrize("most", [0, 1, 3])
def test_similar_pairs_within_other_distances(spark, most):
    rng = random.Random(most)
    texts = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(0, 10))) for _ in range(150)})
    got = {tuple(r) for r in similar_pairs(spark.createDataFrame([("g", t + "!", t) for t in texts], "g string, label string, text string"),
                                           ["g"], "label", "text", most).collect()}
    assert got == {("g", min(s, t, key=lambda x: x + "!") + "!", max(s, t, key=lambda x: x + "!") + "!", edits(s, t))
                   for s, t in itertools.combinations(texts, 2) if edits(s, t) <= most}


def test_texts_are_looked_up_under_few_parts(spark):
    texts = spark.createDataFrame([("abcdefghijklmnopqrstuvwxyz",), ("North Bend",)], "text string")
    # 5 parts for texts as long, 4 and 3 for those one and two characters longer.
    assert {r["count"] for r in possible_pieces(texts, 2).groupBy("text").count().collect()} == {12}


def test_label_days_counts_repeated_rows_and_missing_values(spark):
    day, later = dt.date(2020, 4, 1), dt.date(2020, 4, 2)
    rows = [("Mali", "Gao", day), ("Mali", "Gao", day), ("Mali", "Gao", None), ("Mali", None, later), ("Chad", None, None), (None, "Gao", day), (None, None, day)]
    got = names.label_days(spark.createDataFrame(rows, "country string, province string, ds date")).collect()
    assert {(r.field, r.scope, r.label, r.rows, tuple(sorted(r.days))) for r in got} == {
        ("country", None, "Mali", 4, (day, later)), ("country", None, "Chad", 1, ()),
        ("province", "Mali", "Gao", 3, (day,)), ("province", None, "Gao", 1, (day,))}
    assert len(got) == 4


def test_suggested_rules(spark):
    day = dt.date(2020, 4, 1)
    rows = ([("Iran", None, day)] * 3 + [("iran.", None, day), ("Irän", "Fars", day), ("Georgia", "Tbilisi", day), ("Georgia", "T'bilisi", day)]
            + [(None, "North Bend", day), (None, "North-Bend", day + dt.timedelta(1))])
    obs = spark.createDataFrame(rows, "country string, province string, ds date")
    assert {tuple(r) for r in names.suggested_rules(names.label_days(obs)).collect()} == {
        ("country", None, "iran.", "Iran", 0, 1), ("country", None, "Irän", "Iran", 1, 1), ("country", None, "iran.", "Irän", 1, 1),
        ("province", "Georgia", "Tbilisi", "T'bilisi", 0, 1), ("province", None, "North-Bend", "North Bend", 0, 0)}


def test_renames(spark):
    def series(country, province, first, days, start):
        return [(country, province, dt.date(2020, 5, first) + dt.timedelta(i), start + 10.0 * i) for i in range(days)]
    rows = (series("Swaziland", None, 1, 10, 100.0) + series("Eswatini", None, 12, 5, 195.0)
            + series("Chad", "Old", 1, 5, 500.0) + series("Chad", "New", 6, 5, 545.0) + series("Chad", "Late", 13, 5, 500.0)
            + series("Mali", "A", 1, 5, 10.0) + series("Mali", "B", 6, 5, 50.0))
    got = names.renames(names.series_ends(spark.createDataFrame(rows, "country string, province string, ds date, confirmed double"))).collect()
    assert {tuple(r)[:4] for r in got} == {("Swaziland", None, "Eswatini", None), ("Chad", "Old", "Chad", "New")}
