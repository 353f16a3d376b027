"""Releases, revisions, growth phases, adjusted totals, alerts and sketches, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.functions.rules import DEFAULT_RULES
from epiframe.operators.segments import best_cuts
from epiframe.plans import consistency, phases, revisions, sketches
from epiframe.releases import Releases
from epiframe.session import run_token
from epiframe.streaming import alerts
from epiframe.streaming.totals import start_totals

DAY = dt.date(2020, 6, 1)


def day(n):
    return DAY + dt.timedelta(n)


def at(n, hours=12):
    return dt.datetime(2020, 6, 1) + dt.timedelta(days=n, hours=hours)


def test_readers_see_whole_releases_only(spark):
    name = f"release-test/{run_token()}"
    ours, reader = Releases(spark, name), Releases(spark, name)
    assert reader.current() is None
    with pytest.raises(FileNotFoundError):
        reader.read("a")

    def publish(value, fail=False):
        with ours.new() as folder:
            spark.range(value).write.parquet(f"{folder}/a")
            assert reader.current() is None or reader.read("a").count() == reader.read("b").count() != value
            if fail:
                raise RuntimeError("stopped between two tables")
            spark.range(value).write.parquet(f"{folder}/b")

    def seen():
        return reader.read("a").count(), reader.read("b").count()

    publish(1)
    assert seen() == (1, 1)
    with pytest.raises(RuntimeError):
        publish(2, fail=True)
    assert seen() == (1, 1) and reader.superseded() == []
    for value in (3, 4, 5):
        publish(value)
        assert seen() == (value, value)
    # The release before the newest one stays for readers that have opened it.
    assert len(reader.superseded()) == 1
    # A run that dies without any clean-up leaves tables that nobody reads.
    spark.range(9).write.parquet(f"{reader.current()}-dead/a")
    assert seen() == (5, 5) and len(reader.superseded()) == 2
    Releases(spark, name).new().__enter__()
    assert seen() == (5, 5)


def test_expected_totals_grow_like_settled_ones(spark):
    now = at(100)
    rows = []
    for n in range(101):
        # Each total is reported at noon of its day and rises by a quarter three days later.
        revised = at(n + 3)
        rows.append(("A", day(n), 80.0 if revised <= now else 80.0, at(n), revised if revised <= now else None))
        if revised <= now:
            rows.append(("A", day(n), 100.0, revised, None))
        rows.append((None, day(n), 7.0, at(n), None))
    rows += [("New", day(99), 5.0, at(99), None), ("Gone", day(99), 5.0, at(99), at(100))]
    versions = spark.createDataFrame(rows, "country string, ds date, confirmed double, valid_from timestamp, valid_to timestamp")
    got = {(r.country, r.ds): r for r in revisions.expected_totals(versions, spark.createDataFrame([(now,)], "t timestamp")).collect()}
    assert set(got) == {(c, day(n)) for c in ("A", None) for n in range(41, 101)} | {("New", day(99))}
    for n in range(41, 101):
        a = got["A", day(n)]
        assert (a.age, a.confirmed, a.expected_confirmed) == (100 - n, 100.0 if n <= 97 else 80.0, 100.0)
        assert got[None, day(n)].factor == 1
    assert got["New", day(99)].factor is None and got["New", day(99)].expected_confirmed is None


def all_cuts(n, least):
    yield [0]
    for k in range(1, n // least):
        for cuts in itertools.combinations(range(1, n), k):
            if all(b - a >= least for a, b in itertools.pairwise((0, *cuts, n))):
                yield [0, *cuts]


def test_cheapest_cut_of_a_series():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 13)
        x = np.cumsum([rng.randint(1, 4) for _ in range(n)]).astype(float)
        y = np.array([rng.choice([0.0, 1.0, 2.0, i / 2]) for i in range(n)])

        def cost(cuts):
            total = 0.2 * len(cuts)
            for a, b in itertools.pairwise((*cuts, n)):
                if b - a > 1:
                    total += ((np.polyval(np.polyfit(x[a:b] - x[a], y[a:b], 1), x[a:b] - x[a]) - y[a:b]) ** 2).sum()
            return round(total, 7), len(cuts), cuts
        assert best_cuts(x, y, 0.2, 3) == min(map(cost, all_cuts(n, 3)))[2]


def test_growth_phases_break_on_the_right_days(spark):
    rates = [0.2] * 20 + [0.05] * 30 + [0.0] * 25
    totals = 100 * np.exp(np.cumsum(rates))
    rows = [(c, day(i), float(v)) for c in ("Made-up", None) for i, v in enumerate(totals)] + [("One", DAY, 100.0)]
    got = phases.growth_phases_of(spark.createDataFrame(rows, "country string, ds date, confirmed double"), penalty=0.01).collect()
    for country in ("Made-up", None):
        found = sorted((r for r in got if r.country == country), key=lambda r: r.phase)
        # A day on both lines goes to the later phase.
        assert [(r.phase, r.rows) for r in found] == [(1, 19), (2, 30), (3, 26)]
        assert [r.growth_rate for r in found] == pytest.approx([0.2, 0.05, 0], abs=1e-9)
    assert [tuple(r) for r in got if r.country == "One"] == [("One", 1, DAY, DAY, 1, None)]


def test_unusual_days_are_planted_ones(spark):
    weekly = [50.0, 60.0, 70.0, 80.0, 90.0, 10.0, 5.0]
    new = [weekly[i % 7] for i in range(90)]
    new[45], new[60] = 500.0, -300.0
    rows = [(c, None, day(i), v + shift) for c, shift in (("A", 0), ("B", 1000)) for i, v in enumerate(new)]
    rows += [("Calm", "x", day(i), weekly[i % 7]) for i in range(90)]
    got = phases.unusual_days(spark.createDataFrame(rows, "country string, province string, ds date, new_confirmed double")).collect()
    assert {(r.country, r.ds) for r in got} == {(c, day(i)) for c in "AB" for i in (45, 60)}
    assert {r.spread for r in got} == {1.0}


def test_adjusted_counts_add_up(spark):
    rows = [("Ohio", DAY, "a", 10.0), ("Ohio", DAY, None, 30.0), ("Ohio", day(1), "a", 5.0), ("Ohio", day(2), "a", 0.0), ("Utah", DAY, "a", 1.0)]
    states = [("Ohio", DAY, 60.0), ("Ohio", day(1), 5.0), ("Ohio", day(2), 9.0), ("Iowa", DAY, 1.0)]
    got = {(r.ds, r.county): (r.adjusted_cases, r.adjusted_total) for r in consistency.reconciled(
        spark.createDataFrame(rows, "state string, ds date, county string, cases double"),
        spark.createDataFrame(states, "state string, ds date, total double")).collect()}
    assert got == {(DAY, "a"): (12.0, 48.0), (DAY, None): (36.0, 48.0), (day(1), "a"): (5.0, 5.0), (day(2), "a"): (0.0, 0.0)}
    # No other way to add up changes the values less.
    rng = np.random.default_rng(1)
    old, best = np.array([10.0, 30, 60]), np.array([12.0, 36, 48])
    for step in rng.normal(size=(200, 2)):
        other = best + [*step, step.sum()]
        assert ((other - old) ** 2 / old).sum() >= ((best - old) ** 2 / old).sum()


RAW = ("source_file string, fetched_at timestamp, layout string, country_region string, province_state string, admin2 string, "
       "confirmed string, deaths string, recovered string, lat string, lon string")


def test_alerts_follow_revisions_and_restarts(spark, tmp_path):
    def report(n, place, count, fetched=0):
        return (day(n).strftime("%m-%d-%Y.csv"), at(n + fetched), "current", place, None, None, str(count), None, None, None, None)

    first = [report(n, "Chad", c) for n, c in enumerate([5, 9, 7, 8])] + [report(n, "Mali", 3) for n in (0, 11)]
    late = [report(2, "Chad", 9, fetched=20), report(5, "Mali", 3), report(11, "Chad", 1)]
    name = f"alert-test/{run_token()}"

    def run(rows, part):
        for k, row in enumerate(rows):
            spark.createDataFrame([row], RAW).coalesce(1).write.parquet(str(tmp_path / "in" / f"part={part}{k}"))
        raw = spark.readStream.schema(RAW).option("maxFilesPerTrigger", 2).parquet(str(tmp_path / "in" / "*"))
        releases = Releases(spark, name)
        start_totals(raw, DEFAULT_RULES, alerts.PLACE, releases, str(tmp_path / "progress"), {alerts.ALERTS: alerts.place_alerts})
        return {tuple(r)[0:1] + tuple(r)[2:] for r in releases.read("alerts").collect()}

    assert run(first, "a") == {("Chad", "fall", day(2), day(1), 2.0), ("Chad", "silent", day(10), day(3), None),
                               ("Mali", "silent", day(7), day(0), None)}
    # The revised file withdraws one fall and makes another one; late reports end Mali's silence.
    assert run(late, "b") == {("Chad", "fall", day(3), day(2), 1.0), ("Chad", "fall", day(11), day(3), 7.0), ("Chad", "silent", day(10), day(3), None)}


def test_streamed_totals_hold_no_state_and_count_no_file_twice(spark, tmp_path):
    row = (day(0).strftime("%m-%d-%Y.csv"), at(0), "current", "Chad", None, None, "5", None, None, None, None)
    for part in range(3):
        spark.createDataFrame([row], RAW).coalesce(1).write.parquet(str(tmp_path / "in" / f"part={part}"))
    releases = Releases(spark, f"totals-test/{run_token()}")
    # With lost progress, all batches come again.
    for progress in ("first", "again"):
        raw = spark.readStream.schema(RAW).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in" / "*"))
        query = start_totals(raw, DEFAULT_RULES, ["country"], releases, str(tmp_path / progress))
        assert [len(p["stateOperators"]) for p in query.recentProgress] == [0] * len(query.recentProgress) != []
        assert [(r.country, r.confirmed) for r in releases.read("totals").collect()] == [("Chad", 15.0)]


def test_sketches_count_places_of_any_span(spark):
    obs = spark.range(60_000).select(F.concat(F.lit("c"), (F.col("id") % 4000).cast("string")).alias("country"), F.lit(None).cast("string").alias("province"),
                                     F.date_add(F.lit(DAY), (F.col("id") / 2000).cast("int")).alias("ds"))
    stored = sketches.daily_place_sketches(obs).cache()
    for days, places in ((1, 2000), (2, 4000), (30, 4000)):
        (got,) = sketches.distinct_places(stored.where(F.col("ds") < F.date_add(F.lit(DAY), days))).collect()
        assert got.days == days and got.places == pytest.approx(places, rel=0.05)


def test_readers_guess_the_declared_types(spark, odd_dir):
    from epiframe.plans.patterns import csv_export_types
    got = {r.column: (r.declared, r.guessed) for r in csv_export_types(spark, odd_dir).collect()}
    # Missing values are written as NA, which readers take as missing too.
    assert got == {"country": ("string", "string"), "ds": ("date", "date")} | dict.fromkeys(("confirmed", "deaths", "recovered", "active"), ("double", "double"))
