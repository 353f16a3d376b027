"""Phases of steady growth, and days whose counts stand out from their weekday's pattern."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.segments import best_cuts
from .rankings import THRESHOLD
from .rollups import country_totals, observations, place_totals
from .series import PLACE
from .sql_common import with_totals
from .trajectories import align_at_crossing


def _phases(penalty: float, least_rows: int) -> Callable:
    def run(curve: pd.DataFrame) -> pd.DataFrame:
        curve = curve.sort_values("ds")
        day = curve["day"].to_numpy(dtype=float)
        log = np.log(np.maximum(curve["confirmed"].to_numpy(dtype=float), 1))
        starts = best_cuts(day, log, penalty, least_rows)
        rows = []
        for number, (first, end) in enumerate(zip(starts, [*starts[1:], len(day)], strict=True), 1):
            slope = np.polyfit(day[first:end] - day[first], log[first:end], 1)[0] if end - first > 1 else None
            rows.append((curve["country"].iloc[0], number, curve["ds"].iloc[first], curve["ds"].iloc[end - 1], end - first, slope))
        return pd.DataFrame(rows, columns=["country", "phase", "first_ds", "last_ds", "rows", "growth_rate"])
    return run


def growth_phases_of(aligned: DataFrame, penalty: float = 1.0, least_rows: int = 14) -> DataFrame:
    """Cut each country's curve into phases of steady exponential growth, at the least total cost of all cuts.

    A group is one country's totals, at most one row per day.
    """
    curves = aligned.select("country", "ds", F.unix_date("ds").alias("day"), "confirmed")
    return curves.groupBy("country").applyInPandas(
        _phases(penalty, least_rows), "country string, phase int, first_ds date, last_ds date, rows long, growth_rate double")


def growth_phases(spark: SparkSession, root: str, threshold: float = THRESHOLD, penalty: float = 1.0) -> DataFrame:
    """When each country's growth changed since it reached the threshold, and how fast each phase was."""
    return growth_phases_of(align_at_crossing(country_totals(observations(spark, root)), "country", threshold), penalty)


def _median(values: Column, n: Column) -> Column:
    """Median of the ``n`` values of an array that are not null, the mean of the middle two if their number is even."""
    ordered = F.sort_array(values, asc=False)  # nulls last
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def unusual_days(new_cases: DataFrame, factor: float = 10.0, weeks: int = 4, least: int = 4) -> DataFrame:
    """Rows whose ``new_confirmed`` is far from the median of the same weekday in the weeks around.

    Far is ``factor`` times the usual distance: the median one within ``weeks``
    before and after, at least 1.  A window holds one place's days.
    """
    by_day = Window.partitionBy(*PLACE).orderBy("day")
    known = (new_cases.where("ds is not null").withColumn("day", F.unix_date("ds")).withColumn("nth", F.row_number().over(by_day)).where("nth > 1"))
    around = {f"week{w}": F.max("new_confirmed").over(by_day.rangeBetween(7 * w, 7 * w)) for w in range(-weeks, weeks + 1) if w}
    there = sum((F.col(c).isNotNull().cast("int") for c in around), F.lit(0))
    expected = (known.withColumns(around).withColumn("there", there)
                .withColumn("expected", F.when(F.col("there") >= least, _median(F.array(*around), F.col("there"))))
                .withColumn("off", F.abs(F.col("new_confirmed") - F.col("expected"))))
    # The spread is at least 1, so most rows are ruled out before their usual distance is sorted for.
    far = expected.withColumn("offs", F.collect_list("off").over(by_day.rangeBetween(-7 * weeks, 7 * weeks))).where(F.col("off") > factor)
    usual = _median(F.col("offs"), F.size("offs"))
    return (far.withColumn("spread", F.greatest(usual, F.lit(1.0))).where(F.col("off") > factor * F.col("spread"))
            .select(*PLACE, "ds", "new_confirmed", "expected", "spread"))


def unusual_reporting_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a place reported far more or fewer new cases than usual for the weekday: backlogs and corrections."""
    from ..operators.series import new_counts
    return unusual_days(new_counts(place_totals(observations(spark, root)), PLACE, ["confirmed"]))


UNUSUAL_REPORTING_DAYS_SQL = with_totals(""",
numbered AS (
  SELECT country, province, ds, confirmed - lag(confirmed) OVER w AS n, row_number() OVER w AS nth
  FROM place_totals WINDOW w AS (PARTITION BY country, province ORDER BY ds)
),
days AS (SELECT * FROM numbered WHERE nth > 1),
expected AS (
  SELECT a.country, a.province, a.ds, a.n, median(b.n) AS e
  FROM days a JOIN days b ON a.country IS NOT DISTINCT FROM b.country AND a.province IS NOT DISTINCT FROM b.province
    AND abs(a.ds - b.ds) IN (7, 14, 21, 28)
  GROUP BY ALL HAVING count(*) >= 4
)
SELECT a.country, a.province, a.ds, a.n AS new_confirmed, a.e AS expected, greatest(median(abs(b.n - b.e)), 1) AS spread
FROM expected a JOIN expected b ON a.country IS NOT DISTINCT FROM b.country AND a.province IS NOT DISTINCT FROM b.province
  AND abs(a.ds - b.ds) <= 28
GROUP BY ALL HAVING abs(a.n - a.e) > 10 * greatest(median(abs(b.n - b.e)), 1)""")
