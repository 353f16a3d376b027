"""Plan checks: filters reach the scan, columns are pruned, hot paths stay JVM-side."""

from __future__ import annotations

import contextlib
import io

from epiframe.plans import consistency, counties, names, phases, rollups, trajectories
from epiframe.sources import fetch_table
from epiframe.sources.reports import sort_canonical


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_county_scope_pushes_filters_and_prunes_columns(spark, odd_dir):
    plan = _plan(counties.georgia_county_scope(spark, odd_dir))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for f in ("EqualTo(state,Georgia)", "GreaterThanOrEqual(date,2020-05-01)", "Not(EqualTo(county,Unknown))"):
        assert f in pushed
    assert "fips" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_report_rollups_use_no_python_and_no_unpartitioned_window(spark, odd_dir):
    for df in (rollups.place_daily_totals(spark, odd_dir), trajectories.aligned_series_all(spark, odd_dir),
               rollups.country_daily_totals(spark, odd_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SinglePartition" not in plan


def test_one_scan_per_report_layout(spark, odd_dir):
    # One scan of the rows and one of (file, fetch) for the newest-fetch table, per layout.
    # Checked on the executed plan, where the newest-fetch exchange is reused.
    df = rollups.place_daily_totals(spark, odd_dir)
    df.collect()
    final = _plan(df, "simple").split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "Reused" not in line]
    assert sum("legacy_reports.parquet" in line for line in scans) <= 2
    assert sum("current_reports.parquet" in line for line in scans) <= 2


def test_name_rules_are_not_part_of_the_county_join(spark, tiny_dir):
    assert "California" not in _plan(consistency.consistent_state_totals(spark, tiny_dir))


def test_streamed_observations_are_not_shuffled(spark, tmp_path):
    rows = spark.range(20_000).selectExpr(
        "uuid() country", "uuid() province", "double(id) confirmed", "double(id) deaths", "double(id) recovered", "rand() lat", "rand() lon",
        "date_add(date'2020-05-01', int(id % 9)) ds", "id % 2 fetch_id")
    rows.write.parquet(fetch_table.data_path(str(tmp_path)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        current = fetch_table.read_streamed(spark, str(tmp_path))
        assert "Exchange hashpartitioning" not in _plan(current, "simple")
        assert current.count() == 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_medians_are_sorted_without_a_lambda(spark):
    rows = spark.createDataFrame([], "country string, province string, ds date, new_confirmed double")
    assert "lambda" not in _plan(phases.unusual_days(rows))


def test_sorted_parts_hold_a_bounded_number_of_rows(spark):
    rows = spark.range(2000).selectExpr("if(id % 7 = 0, null, string(id % 50)) country", "string(id) province", "date'2020-05-01' ds")
    parts = sort_canonical(rows, part_rows=200).rdd.glom().map(lambda p: [(r.country is None, r.country or "", r.province) for r in p]).collect()
    assert max(map(len, parts)) < 600
    joined = [r for p in parts for r in p]
    assert len(joined) == 2000 and joined == sorted(joined)


def test_label_days_are_not_shuffled_by_province_and_day(spark):
    obs = spark.createDataFrame([], "country string, province string, ds date")
    dealt = [line for line in _plan(names.label_days(obs), "simple").splitlines() if "Exchange hashpartitioning" in line and "ds#" in line]
    assert dealt and not any("province#" in line or "label#" in line for line in dealt)
