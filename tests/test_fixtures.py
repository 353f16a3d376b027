"""Golden tests on small hand-built tables covering the semantic traps.

All rows below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from epiframe.operators import aggregate as A
from epiframe.operators import topk, windows
from epiframe.operators.series import pava
from epiframe.plans import rankings, rollups, trajectories
from epiframe.sources import geojson as G
from epiframe.sources.html import cell_text, population_rows
from epiframe.sources.reports import CANONICAL_SCHEMA
from epiframe.plans.counties import rates_of, scope_series

D = dt.date


def d(s):
    return dt.date.fromisoformat("2020-" + s)


OBS = [
    ("China", "Hubei", "03-01", 400, 10, 20), ("China", "Hubei", "03-02", 500, 20, 50),
    ("China", "Hubei", "03-03", 500, 25, 100), ("China", "Hubei", "03-04", 600, 30, 150),
    ("China", "Beijing", "03-04", None, None, None),
    ("Italy", None, "03-01", 99, 1, None), ("Italy", None, "03-02", 100, 2, None), ("Italy", None, "03-04", 300, 10, 5),
    ("United States", "Washington", "03-01", 60, 1, 0), ("United States", "Washington", "03-01", 50, 1, 0),
    ("United States", "Washington", "03-02", 90, 3, 0), ("United States", "New York", "03-02", 5, 0, 0),
    ("United States", "Washington", "03-03", 120, 4, 1), ("United States", "New York", "03-03", 200, 2, 0),
    ("United States", "California", "03-03", 150, 1, 0), ("United States", None, "03-04", 130, 0, 140),
    ("Malta", None, "03-01", 3, None, None),
]


@pytest.fixture(scope="module")
def obs(spark):
    rows = [(c, p, None if v is None else float(v), None if x is None else float(x), None if r is None else float(r),
             d(day), None, None) for c, p, day, v, x, r in OBS]
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def test_two_kinds_of_sum(obs):
    strict = {(r.country, r.ds): r.confirmed for r in rollups.strict_totals(obs).collect()}
    skip = {(r.country, r.ds): r.confirmed for r in rollups.country_totals(obs).collect()}
    assert strict[("China", d("03-04"))] is None
    assert skip[("China", d("03-04"))] == 600


def test_plateau_takes_two_slots(obs):
    got = [(r.country, r.ds, r.confirmed) for r in rankings.top_peak_rows_of(rollups.strict_totals(obs)).collect()]
    assert got == [("China", d("03-02"), 500), ("China", d("03-03"), 500), ("United States", d("03-03"), 470),
                   ("Italy", d("03-04"), 300), ("Malta", d("03-01"), 3)]


def test_distinct_top_entities(obs):
    got = [(r.country, r.peak, r.rank) for r in topk.top_entities(rollups.country_totals(obs), "country").collect()]
    assert got == [("China", 600, 1), ("United States", 470, 2), ("Italy", 300, 3), ("Malta", 3, 4)]


def test_inclusive_threshold(obs):
    got = {r.country: r.first_ds for r in A.first_crossing(rollups.country_totals(obs), "country").collect()}
    assert got == {"China": d("03-01"), "Italy": d("03-02"), "United States": d("03-01")}


def test_alignment_counts_rows_and_keeps_dips(obs):
    daily = rollups.country_totals(obs)
    got = {}
    for r in trajectories.align_at_crossing(daily, "country").orderBy("country", "rn").collect():
        got.setdefault(r.country, []).append(r.confirmed)
    assert got == {"China": [400, 500, 500, 600], "Italy": [100, 300], "United States": [110, 95, 470, 130]}


def test_horizon_clip(obs):
    rows = trajectories.aligned_top_countries(obs).collect()
    assert len(rows) == 6
    assert max(r.rn for r in rows) == 2


def test_active_is_not_clamped(obs):
    us = {(r.province, r.ds): r.active for r in rollups.us_place_totals(obs).collect()}
    assert us[(None, d("03-04"))] == -10


def test_null_is_a_group(obs):
    got = {r.province: r.n for r in A.key_totals(rollups.us_place_totals(obs), "province").collect()}
    assert got == {"Washington": 320, "New York": 205, "California": 150, None: 130}


def test_leaders(obs):
    got = [(r.province, r.ds, r.confirmed) for r in rankings.top_leader_rows_of(rollups.us_place_totals(obs)).collect()]
    assert got == [("New York", d("03-03"), 200), (None, d("03-04"), 130), ("Washington", d("03-01"), 110),
                   ("Washington", d("03-02"), 90)]


def test_state_trajectories_null_keys_match(obs):
    got = sorted((r.province or "", r.rn, r.confirmed) for r in trajectories.aligned_states(obs).collect())
    assert got == [("", 1, 130), ("New York", 1, 200), ("Washington", 1, 110), ("Washington", 2, 90),
                   ("Washington", 3, 120)]


def test_composition_all_null_sum_is_zero(obs):
    rows = [r for r in trajectories.composition_of(rollups.country_rollup(obs)).collect() if r.country == "Italy"]
    got = {(r.rn, r.metric): r.value for r in rows}
    assert got == {(1, "active"): 98, (1, "deaths"): 2, (1, "recovered"): 0,
                   (2, "active"): 285, (2, "deaths"): 10, (2, "recovered"): 5}


def test_peak_rows_keep_ties_and_drop_nulls(obs):
    got = sorted((r.country, r.ds) for r in windows.peak_rows(rollups.strict_totals(obs), "country").collect())
    assert ("China", d("03-02")) in got and ("China", d("03-03")) in got
    assert all(c != "China" or ds != d("03-04") for c, ds in got)


def _write(path, text, bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


SERIES = [("2020-04-30", "Appling", "Georgia", 90, 1), ("2020-05-01", "Appling", "Georgia", 100, 2),
          ("2020-05-02", "Appling", "Georgia", 120, 2), ("2020-05-01", "Ben Hill", "Georgia", 30, 0),
          ("2020-05-01", "Fulton", "Georgia", 3000, 100), ("2020-05-01", "Unknown", "Georgia", 7, 0),
          ("2020-05-01", None, "Georgia", 1, 0), ("2020-05-01", "Fulton", "Ohio", 25, 0)]
APPLING = '{"features":[{"geometry":{"type":"Polygon","coordinates":[[[-82,31],[-81,31],[-81,32],[-82,31]]]}}]}'
BEN_HILL = ('{"features":[{"geometry":{"type":"MultiPolygon","coordinates":[[[[-84,33],[-83,33],[-83,34],[-84,33]]],'
            '[[[-85,30],[-84.5,30],[-84.5,30.5],[-85,30]]]]}}]}')
PAGE = ('<table><thead><tr><th>Rank</th><th>County</th><th>Population</th></tr></thead>\n'
        '<tr><td>1</td><td><a href=f>Fulton County</a><br></td><td>1,000,000</td></tr>\n'
        '<tr><td>2</td><td> Appling County </td><td>20,000</td></tr>\n'
        '<tr><td colspan="3">Source: Census Bureau</td></tr></table>')


@pytest.fixture(scope="module")
def county_inputs(spark):
    series = spark.createDataFrame([(dt.date.fromisoformat(a), b, c, e, f) for a, b, c, e, f in SERIES],
                                   "date date, county string, state string, cases long, deaths long")
    docs = spark.createDataFrame([(1, "Georgia", "Appling", APPLING), (2, "Georgia", "Ben Hill", BEN_HILL),
                                  (3, "Georgia", "Broken", '{"features":[{"geometry":{"type":"Po'),
                                  (4, "Other", "Far", '{"features":[{"geometry":{"type":"Polygon","coordinates":'
                                                      '[[[150,-33],[151,-33],[151,-34],[150,-33]]]}}]}')],
                                 "doc_id long, state string, county string, geojson string")
    pages = spark.createDataFrame([(9, "https://pages.invalid/georgia/counties", PAGE)], "page_id long, url string, html string")
    return series, docs, pages


def test_scope_keeps_rows_two_to_five(county_inputs):
    series, _, _ = county_inputs
    got = sorted((r.county, r.date.isoformat(), r.cases) for r in scope_series(series).collect())
    assert got == [("Appling", "2020-05-01", 100.0), ("Appling", "2020-05-02", 120.0),
                   ("Ben Hill", "2020-05-01", 30.0), ("Fulton", "2020-05-01", 3000.0)]


def test_population_page(county_inputs):
    _, _, pages = county_inputs
    got = sorted((r.state, r.county, r.pop) for r in population_rows(pages).collect())
    assert got == [("Georgia", "Appling", 20000.0), ("Georgia", "Fulton", 1000000.0)]


def test_vertices_and_malformed_documents(county_inputs):
    _, docs, _ = county_inputs
    v = G.vertices(G.parsed_geometry(docs))
    counts = {r.county: r["count"] for r in v.groupBy("county").count().collect()}
    assert counts == {"Appling": 4, "Ben Hill": 8, "Far": 4}
    parts = {r.part for r in v.where(F.col("county") == "Ben Hill").collect()}
    assert parts == {0, 1}


def test_sign_pairing_matches_positions_only_west_and_north(county_inputs):
    _, docs, _ = county_inputs
    geom = G.parsed_geometry(docs)
    pairs = G.sign_pairs(geom)
    appling = [(r.lon, r.lat) for r in pairs.where(F.col("county") == "Appling").orderBy("seq").collect()]
    assert appling == [(-82.0, 31.0), (-81.0, 31.0), (-81.0, 32.0), (-82.0, 31.0)]
    far = [(r.lon, r.lat) for r in pairs.where(F.col("county") == "Far").orderBy("seq").collect()]
    assert far != [(150.0, -33.0), (151.0, -33.0), (151.0, -34.0), (150.0, -33.0)]
    assert pairs.where(F.col("county") == "Broken").count() == 0


def test_mercator_point(spark):
    from epiframe.operators.chart_data import project_mercator
    r = project_mercator(spark.createDataFrame([(-82.0, 31.0), (0.0, 90.0)], "lon double, lat double")).collect()
    assert round(r[0].x, 6) == -1.431170 and round(r[0].y, 6) == 0.569563
    assert r[1].y is None


def test_rate_map_rows(county_inputs):
    series, docs, pages = county_inputs
    from epiframe.operators.joins import attach_geometry
    pops = population_rows(pages).where(F.col("state") == "Georgia").select("county", "pop")
    rates = rates_of(scope_series(series), pops)
    verts = G.vertices(G.parsed_geometry(docs.where(F.col("state") == "Georgia"))).drop("state")
    m = attach_geometry(rates, verts, "county")
    rows = m.collect()
    assert len(rows) == 16
    app = sorted(r.cases_per_thousand for r in rows if r.county == "Appling")
    assert app == [5.0] * 4 + [6.0] * 4
    assert all(r.cases_per_thousand is None for r in rows if r.county == "Ben Hill")
    assert not any(r.county == "Fulton" for r in rows)
    frames = A.count_periods(m, "date").collect()[0]
    assert (frames.dates, frames.frames) == (2, 4)


def test_entities_and_small_words_in_population_pages(spark):
    page = PAGE.replace("<td>", "<td>&#x41;&eacute;&#241;&amp;lt;&nbsp;", 1)
    first = spark.createDataFrame([(f"<td>{t}</td>",) for t in ("&#x41;&eacute;&#241;", "&amp;lt;", "a&nbsp;b &apos;c&apos;", "plain", "")], "cell string")
    assert [r[0] for r in first.select(cell_text(F.col("cell"))).collect()] == ["Aéñ", "&lt;", "a b 'c'", "plain", ""]
    pages = spark.createDataFrame([(1, "https://pages.invalid/district-of-columbia/x", page),
                                   (2, "https://pages.invalid/ohio/x", PAGE.replace("th>", "td>"))], "page_id long, url string, html string")
    assert {(r.page_id, r.state) for r in population_rows(pages).collect()} == {(1, "District of Columbia")}


def test_monotone_fit_equals_exact_fractions():
    import random
    from fractions import Fraction
    rng = random.Random(0)
    for _ in range(3000):
        y = [rng.randrange(50) for _ in range(rng.randint(1, 25))]
        # Largest over all starts of the smallest mean over all ends, in exact arithmetic.
        exact = [max(min(Fraction(sum(y[a:b + 1]), b + 1 - a) for b in range(i, len(y))) for a in range(i + 1)) for i in range(len(y))]
        assert pava(np.array(y)).tolist() == [float(e) for e in exact]
