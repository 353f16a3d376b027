"""Report and county jobs on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from epiframe.plans import boundaries, counties, history, series

UTC = dt.timezone.utc


def at(month, day, hour=20):
    return dt.datetime(2020, month, day, hour, tzinfo=UTC)


def day(n):
    return dt.date(2020, 3, n)


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def geojson(kind, coordinates):
    return f'{{"features": [{{"geometry": {{"type": "{kind}", "coordinates": {coordinates}}}}}]}}'


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Tables made up for these tests: one country that doubles, one with a gap, one state with two sources."""
    folder = tmp_path_factory.mktemp("made")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))

    place = "province_state string, country_region string, confirmed string, deaths string, recovered string"
    write("legacy_reports", [("03-20-2020.csv", at(3, 20), None, "Chad", "50", "0", "0")], f"source_file string, fetched_at timestamp, {place}")
    chad = [(22, "100", 22), (23, "200", 23), (23, "210", 25), (24, "400", 26), (26, "800", 26)]
    rows = [(f"03-{d}-2020.csv", at(3, f), None, "Chad", n, "0", "0") for d, n, f in chad]
    rows += [("03-22-2020.csv", at(3, 22), None, "Mali", "7", "oops", "-1"), ("03-26-2020.csv", at(3, 26), None, "Mali", "9", "NA", " 2 ")]
    rows += [("03-22-2020.csv", at(3, 22), "Ohio", "US", "10", "0", "0"), ("03-24-2020.csv", at(3, 26), "Ohio", "US", "30", "0", "0")]
    write("current_reports", [(*r, None, None, None) for r in rows],
          f"source_file string, fetched_at timestamp, {place}, admin2 string, lat string, long_ string")
    write("name_rules", [(1, "country", "equals", "US", "United States", None)],
          "rule_id int, field string, test string, pattern string, canonical string, guard_country string")
    write("county_series", [(day(22), "Adams", "Ohio", "1", 6, 0), (day(22), "Allen", "Ohio", "2", 2, 0), (day(25), "Adams", "Ohio", "1", 9, 0)],
          "date date, county string, state string, fips string, cases long, deaths long")
    write("boundary_docs", [
        (1, "Ohio", "Adams", geojson("Polygon", [square(0, 0, 4), square(1, 1, 2)])),
        (2, "Ohio", "Adams", geojson("Polygon", [square(0, 0, 4), square(1, 1, 2)])),
        (3, "Ohio", "Allen", geojson("MultiPolygon", [[square(0, 0, 1)], [square(10, 0, 1)[:-1]]])),
        (4, "Ohio", "Clark", '{"features": [{"geometry": {"type": "Polygon", "coo'),
        (5, "Ohio", "Stark", geojson("Point", [1, 2])),
        (6, "Ohio", "Wayne", '{"features": []}'),
    ], "doc_id long, state string, county string, geojson string")
    return str(folder)


def test_gaps(spark, made):
    got = {(r.country, r.gap_start.day, r.gap_end.day, r.days, r.no_file_days) for r in series.series_gaps(spark, made).collect()}
    assert got == {("Chad", 21, 21, 1, 1), ("Chad", 25, 25, 1, 1), ("Mali", 23, 25, 3, 1), ("United States", 23, 23, 1, 0)}


def test_growth_and_doubling(spark, made):
    (fit,) = series.growth_rate_fit(spark, made).collect()
    days, logs = [20, 22, 23, 24, 26], [math.log(n) for n in (50, 100, 210, 400, 800)]
    x, y = sum(days) / 5, sum(logs) / 5
    slope = sum((a - x) * (b - y) for a, b in zip(days, logs, strict=True)) / sum((a - x) ** 2 for a in days)
    assert (fit.country, fit["rows"]) == ("Chad", 5)
    assert (fit.growth_rate, fit.doubling_days) == pytest.approx((slope, math.log(2) / slope))
    doubled = {r.ds.day: r.doubling_days for r in series.doubling_time(spark, made).collect()}
    assert doubled == {22: 2, 23: 1, 24: 2, 26: 2}


def test_two_sources_of_state_totals(spark, made):
    got = {r.ds.day: tuple(r)[2:] for r in counties.source_reconciliation(spark, made).collect()}
    assert got == {22: (10, 8, 2, 0.25), 24: (30, None, None, None), 25: (None, 9, None, None)}


def test_checked_documents(spark, made):
    got = {r.doc_id: (r.status, r.rings, r.vertices, r.open_rings, r.repeated) for r in boundaries.boundary_doc_validation(spark, made).collect()}
    assert got == {1: ("ok", 2, 10, 0, True), 2: ("ok", 2, 10, 0, True), 3: ("ok", 2, 9, 1, False), 4: ("malformed", 0, 0, 0, False),
                   5: ("not_polygon", 0, 0, 0, False), 6: ("no_features", 0, 0, 0, False)}


def test_areas_and_centres(spark, made):
    got = {r.doc_id: (r.area, r.cen_lon, r.cen_lat) for r in boundaries.county_centroids(spark, made).collect()}
    assert got == {1: pytest.approx((12, 2, 2)), 2: pytest.approx((12, 2, 2)), 3: pytest.approx((2, 5.5, 0.5))}


def test_past_forecasts(spark):
    steady = spark.createDataFrame([("Chad", day(1) + dt.timedelta(n), 100.0 + 10 * n) for n in range(10)], "country string, ds date, confirmed double")
    got = {r.horizon: (r.comparisons, r.naive_error, r.forecast_error) for r in history.backtest(steady, horizon=3).collect()}
    # Only the first day has no increase to go by, and so misses by what was added.
    assert got == {h: (10 - h, pytest.approx(10 * h), pytest.approx(10 * h / (10 - h))) for h in (1, 2, 3)}


def test_distance_of_curves(spark):
    curves = [("A", n, 100 * math.e ** n) for n in range(1, 5)] + [("B", n, 100 * math.e ** (n + 2)) for n in range(1, 4)]
    (got,) = history.curve_distances(spark.createDataFrame(curves, "country string, rn long, confirmed double")).collect()
    assert tuple(got) == ("A", "B", 3, pytest.approx(2))
