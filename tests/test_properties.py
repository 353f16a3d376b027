"""Properties of the series steps, checked against brute force or held-out data.

Series values below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiframe.functions.rules import DEFAULT_RULES, canonical_country
from epiframe.functions.text import clean_text
from epiframe.operators import series as S
from epiframe.plans import rollups, series


def brute_isotonic(y):
    """Closed form: fitted_i = max over j<=i of min over k>=i of mean(y[j..k])."""
    n = len(y)
    return [max(min(np.mean(y[j:k + 1]) for k in range(i, n)) for j in range(0, i + 1)) for i in range(n)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=12))
def test_pava_matches_closed_form(values):
    y = np.array(values, dtype=float)
    assert np.allclose(S.pava(y), brute_isotonic(y))


def test_monotone_repair_is_non_decreasing_and_keeps_means(spark, odd_dir):
    rows = series.monotone_cumulative_repair(spark, odd_dir).orderBy("country", "province", "ds").collect()
    by_place = {}
    for r in rows:
        by_place.setdefault((r.country, r.province), []).append(r)
    for place, rs in by_place.items():
        fitted = [r.fitted for r in rs]
        assert all(a <= b + 1e-9 for a, b in zip(fitted, fitted[1:])), place
        assert math.isclose(sum(fitted), sum(r.confirmed for r in rs), rel_tol=1e-9, abs_tol=1e-6)
        assert all(r.adjusted == (r.fitted != r.confirmed) for r in rs)


def test_logistic_fit_recovers_made_up_curve(spark):
    t = np.arange(0, 60)
    k, r, t0 = 50000.0, 0.18, 30.0
    y = k / (1 + np.exp(-r * (t - t0)))
    res = S.fit_logistic(t, y)
    assert res is not None
    assert abs(res[0] - k) / k < 0.02 and abs(res[1] - r) < 0.01 and abs(res[2] - t0) < 1.0
    assert S.fit_logistic(np.arange(3), np.array([1.0, 2.0, 3.0])) is None


def test_logistic_fit_of_early_growth():
    t = np.arange(0, 40)
    final, *_ = S.fit_logistic(t, 1e7 / (1 + np.exp(-0.2 * (t - 80.0))))
    assert abs(final - 1e7) < 5e5
    assert S.fit_logistic(t, 100 * np.exp(0.2 * t)) is None


def test_forecast_beats_carrying_the_last_value_on_held_out_days(spark):
    start = dt.date(2020, 3, 1)
    rows = [("A", start + dt.timedelta(days=i), float(100 + 37 * i + (i % 3))) for i in range(40)]
    daily = spark.createDataFrame(rows, "country string, ds date, confirmed double")
    train = daily.where(F.col("ds") < start + dt.timedelta(days=33))
    held = {r.ds: r.confirmed for r in daily.where(F.col("ds") >= start + dt.timedelta(days=33)).collect()}
    fc = {r.ds: r.forecast_confirmed for r in series.forecast_of(train).collect()}
    last = train.agg(F.max_by("confirmed", "ds")).first()[0]
    err = np.mean([abs(fc[d] - v) / v for d, v in held.items()])
    naive = np.mean([abs(last - v) / v for v in held.values()])
    assert err < 0.01 and err < naive


def test_approx_rate_quantiles_within_rank_bound(spark, odd_dir):
    from epiframe.plans import counties
    rates = counties.county_daily_rates(spark, odd_dir).where(F.col("cases_per_thousand").isNotNull())
    values = {}
    for r in rates.collect():
        values.setdefault(r.date, []).append(r.cases_per_thousand)
    for r in counties.approx_rate_quantiles(spark, odd_dir).collect():
        v = sorted(values[r.date])
        n = len(v)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_name_rules_are_idempotent(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/current_reports.parquet").select("country_region").distinct()
    once = raw.select(canonical_country(clean_text("country_region"), DEFAULT_RULES).alias("c"))
    twice = once.select(canonical_country(clean_text("c"), DEFAULT_RULES).alias("c"))
    assert sorted(r.c or "" for r in once.collect()) == sorted(r.c or "" for r in twice.collect())


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    obs = rollups.observations(spark, odd_dir)
    a = sorted(map(tuple, rollups.place_totals(obs).collect()), key=str)
    b = sorted(map(tuple, rollups.place_totals(obs.repartition(5, "ds")).collect()), key=str)
    assert a == b


def test_composition_adds_up_to_confirmed(spark, odd_dir):
    from epiframe.plans import trajectories
    comp = trajectories.case_composition(spark, odd_dir)
    sums = {(r.country, r.rn): r.s for r in comp.groupBy("country", "rn").agg(F.sum("value").alias("s")).collect()}
    obs = rollups.observations(spark, odd_dir)
    aligned = trajectories.align_at_crossing(rollups.country_totals(obs), "country")
    for r in aligned.collect():
        if (r.country, r.rn) in sums:
            assert math.isclose(sums[(r.country, r.rn)], r.confirmed, abs_tol=1e-6)


def test_ordinals_have_no_gaps(spark, odd_dir):
    from epiframe.plans import trajectories
    rows = trajectories.aligned_series_all(spark, odd_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.country, []).append(r.rn)
    for rns in by.values():
        assert sorted(rns) == list(range(1, len(rns) + 1))


@pytest.mark.parametrize("a,b", list(itertools.combinations([1, 4, 9], 2)))
def test_gap_fill_covers_every_day(spark, a, b):
    rows = [("X", None, dt.date(2020, 1, a), float(a), 0.0, 0.0), ("X", None, dt.date(2020, 1, b), float(b), 0.0, 0.0)]
    df = spark.createDataFrame(rows, "country string, province string, ds date, confirmed double, deaths double, recovered double")
    out = S.fill_forward(df, ["country", "province"], ["confirmed", "deaths", "recovered"]).orderBy("ds").collect()
    assert [r.ds.day for r in out] == list(range(a, b + 1))
    assert [r.filled for r in out] == [False] + [True] * (b - a - 1) + [False]
    assert all(r.confirmed == (a if r.ds.day < b else b) for r in out)
