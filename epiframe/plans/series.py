"""Series diagnostics, repairs and growth measures over the daily rollups."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import safe_ratio
from ..functions.text import date_from_file_name
from ..operators import series as S
from ..operators.windows import latest_rows
from ..sources.reports import read_report_rows
from .rankings import THRESHOLD
from .rollups import country_totals, observations, place_totals
from .sql_common import with_totals

PLACE = ["country", "province"]


def cumulative_dips(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a place's cumulative confirmed count fell below its previous reported value."""
    return S.dips(place_totals(observations(spark, root)), PLACE, "confirmed")


def report_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day between the first and last report file, with a running count
    of days that have no file at all (any fetch, either layout)."""
    files = read_report_rows(spark, root).select(date_from_file_name("source_file").alias("day")).distinct()
    span = files.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = days.join(files.withColumn("has_file", F.lit(1)), "day", "left")
    # The calendar holds one row per day of the reporting span, so a single
    # ordered window over it is small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select("day", F.sum(F.when(F.col("has_file").isNull(), 1).otherwise(0)).over(w).alias("missing_to_date"))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of calendar days missing inside each place's series, and how many had no file."""
    runs = S.gaps(place_totals(observations(spark, root)), PLACE)
    cal = F.broadcast(report_calendar(spark, root))
    before = cal.select(F.col("day").alias("prev_ds"), F.col("missing_to_date").alias("_m0"))
    through = cal.select(F.col("day").alias("gap_end"), F.col("missing_to_date").alias("_m1"))
    out = runs.join(before, "prev_ds", "left").join(through, "gap_end", "left")
    return out.select(*PLACE, "gap_start", "gap_end", F.col("days").cast("int").alias("days"),
                      (F.col("_m1") - F.col("_m0")).cast("int").alias("no_file_days"))


def gap_filled_series(spark: SparkSession, root: str) -> DataFrame:
    """Every place with a row for every day of its span, values carried over gaps."""
    return S.fill_forward(place_totals(observations(spark, root)), PLACE, ["confirmed", "deaths", "recovered"])


def monotone_cumulative_repair(spark: SparkSession, root: str) -> DataFrame:
    """Each place's confirmed series replaced by its closest never-decreasing series."""
    fitted = S.monotone_fit(place_totals(observations(spark, root)), PLACE, "confirmed")
    return fitted.select(*PLACE, "ds", "confirmed", "fitted", (F.col("fitted") != F.col("confirmed")).alias("adjusted"))


def daily_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """New confirmed cases and deaths per reported day for each place."""
    out = S.new_counts(place_totals(observations(spark, root)), PLACE, ["confirmed", "deaths"])
    return out.select(*PLACE, "ds", "confirmed", "new_confirmed", "new_deaths")


def rolling_new_cases(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each country's new confirmed cases per day and their seven-day average."""
    daily = S.new_counts(country_totals(observations(spark, root)), ["country"], ["confirmed"])
    out = S.trailing_mean(daily, ["country"], "new_confirmed", days)
    return out.select("country", "ds", "new_confirmed", "avg7", "rows7")


def doubling_time(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """For each country and day past 100 cases, the days its total took to double."""
    out = S.days_since_fraction(country_totals(observations(spark, root)), ["country"], "confirmed", 0.5)
    return out.where(F.col("confirmed") >= threshold).select("country", "ds", "confirmed", "doubling_days")


def case_fatality_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deaths per confirmed case on its latest report day."""
    latest = latest_rows(country_totals(observations(spark, root)), "country", "ds")
    return latest.select("country", "ds", "confirmed", "deaths", safe_ratio("deaths", "confirmed").alias("cfr"))


def growth_rate_fit(spark: SparkSession, root: str, days: int = 14, min_rows: int = 3) -> DataFrame:
    """Recent exponential growth rate and doubling time from the last two weeks of totals."""
    daily = country_totals(observations(spark, root))
    w = Window.partitionBy("country")
    recent = (daily.withColumn("last_ds", F.max("ds").over(w))
              .where((F.col("confirmed") > 0) & (F.col("ds") > F.date_sub("last_ds", days))))
    fit = (recent.groupBy("country", "last_ds")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.regr_slope(F.ln("confirmed"), F.unix_date("ds").cast("double")).alias("growth_rate"))
           .where(F.col("rows") >= min_rows))
    return fit.select("country", "last_ds", "rows", "growth_rate",
                      F.when(F.col("growth_rate") > 0, F.lit(math.log(2)) / F.col("growth_rate")).alias("doubling_days"))


def forecast_of(daily: DataFrame, horizon: int = 7, lookback: int = 7) -> DataFrame:
    """Linear extrapolation of the mean daily increase over the last ``lookback`` days.

    The increase is measured between the latest row and the earliest row
    inside the lookback window and is never negative, since the forecast is
    of a cumulative count.
    """
    w = Window.partitionBy("country")
    recent = (daily.withColumn("last_ds", F.max("ds").over(w))
              .where(F.col("ds") >= F.date_sub("last_ds", lookback)))
    ends = recent.groupBy("country", "last_ds").agg(
        F.max_by("confirmed", "ds").alias("last_confirmed"),
        F.min_by(F.struct("ds", "confirmed"), "ds").alias("first"))
    span = F.datediff("last_ds", F.col("first.ds"))
    slope = F.when(span > 0, F.greatest(F.lit(0.0), (F.col("last_confirmed") - F.col("first.confirmed")) / span)) \
        .otherwise(F.lit(0.0))
    base = ends.select("country", "last_ds", "last_confirmed", slope.alias("daily_increase"))
    steps = base.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select("country", "last_ds", "last_confirmed", "daily_increase", "horizon",
                        F.date_add("last_ds", F.col("horizon")).alias("ds"),
                        (F.col("last_confirmed") + F.col("horizon") * F.col("daily_increase")).alias("forecast_confirmed"))


def case_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Forecast each country's cumulative confirmed cases for the next seven days."""
    return forecast_of(country_totals(observations(spark, root)), horizon)


LOGISTIC_SCHEMA = ("country string, first_ds date, n_points bigint, final_size double, growth_rate double, "
                   "midpoint_days double, peak_ds date, rmse double")


def logistic_fits(aligned: DataFrame) -> DataFrame:
    """Fit a logistic curve to each country's aligned series (days since crossing -> confirmed).

    A peak more than 100,000 days away is beyond any calendar and has no date.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        res = S.fit_logistic(pdf["days_since"].to_numpy(), pdf["confirmed"].to_numpy())
        first = pdf["first_ds"].iloc[0]
        row = {"country": pdf["country"].iloc[0], "first_ds": first, "n_points": len(pdf)}
        if res is None:
            row.update(final_size=None, growth_rate=None, midpoint_days=None, peak_ds=None, rmse=None)
        else:
            k, r, t0, rmse = res
            row.update(final_size=k, growth_rate=r, midpoint_days=t0,
                       peak_ds=first + pd.Timedelta(days=round(t0)) if abs(t0) < 1e5 else None, rmse=rmse)
        return pd.DataFrame([row])

    cols = aligned.select("country", "first_ds", "days_since", "confirmed")
    return cols.groupBy("country").applyInPandas(fit, LOGISTIC_SCHEMA)


def growth_curve_fit(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Logistic growth curve per country: final size, growth rate and peak (midpoint) day."""
    from .trajectories import align_at_crossing
    aligned = align_at_crossing(country_totals(observations(spark, root)), "country", threshold)
    return logistic_fits(aligned.withColumn("days_since", F.datediff("ds", "first_ds")))


CUMULATIVE_DIPS_SQL = with_totals("""
SELECT country, province, ds, confirmed, prev_ds, prev_confirmed, prev_confirmed - confirmed AS "drop" FROM (
  SELECT *, lag(ds) OVER w AS prev_ds, lag(confirmed) OVER w AS prev_confirmed FROM place_totals
  WINDOW w AS (PARTITION BY country, province ORDER BY ds))
WHERE confirmed < prev_confirmed""")
SERIES_GAPS_SQL = with_totals(""",
file_days AS (
  SELECT DISTINCT CAST(try_strptime(regexp_extract(source_file, '([0-9]{2}-[0-9]{2}-[0-9]{4})\\.csv$', 1), '%m-%d-%Y') AS DATE) AS day
  FROM report_rows
),
runs AS (
  SELECT country, province, prev_ds + 1 AS gap_start, ds - 1 AS gap_end FROM (
    SELECT *, lag(ds) OVER (PARTITION BY country, province ORDER BY ds) AS prev_ds FROM place_totals)
  WHERE ds - prev_ds > 1
)
SELECT r.country, r.province, r.gap_start, r.gap_end, CAST(r.gap_end - r.gap_start + 1 AS INTEGER) AS days,
       CAST((SELECT COUNT(*) FROM range(r.gap_start, r.gap_end + INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)
             WHERE CAST(g.d AS DATE) NOT IN (SELECT day FROM file_days WHERE day IS NOT NULL)) AS INTEGER) AS no_file_days
FROM runs r""")
GAP_FILLED_SERIES_SQL = with_totals(""",
spans AS (SELECT country, province, min(ds) AS lo, max(ds) AS hi FROM place_totals GROUP BY country, province),
grid AS (SELECT country, province, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS ds FROM spans)
SELECT g.country, g.province, g.ds,
       (SELECT p.confirmed FROM place_totals p WHERE p.country IS NOT DISTINCT FROM g.country
          AND p.province IS NOT DISTINCT FROM g.province AND p.ds <= g.ds ORDER BY p.ds DESC LIMIT 1) AS confirmed,
       (SELECT p.deaths FROM place_totals p WHERE p.country IS NOT DISTINCT FROM g.country
          AND p.province IS NOT DISTINCT FROM g.province AND p.ds <= g.ds ORDER BY p.ds DESC LIMIT 1) AS deaths,
       (SELECT p.recovered FROM place_totals p WHERE p.country IS NOT DISTINCT FROM g.country
          AND p.province IS NOT DISTINCT FROM g.province AND p.ds <= g.ds ORDER BY p.ds DESC LIMIT 1) AS recovered,
       NOT EXISTS (SELECT 1 FROM place_totals p WHERE p.country IS NOT DISTINCT FROM g.country
          AND p.province IS NOT DISTINCT FROM g.province AND p.ds = g.ds) AS filled
FROM grid g""")
DAILY_NEW_CASES_SQL = with_totals("""
SELECT country, province, ds, confirmed,
       confirmed - COALESCE(lag(confirmed) OVER w, 0) AS new_confirmed,
       deaths - COALESCE(lag(deaths) OVER w, 0) AS new_deaths
FROM place_totals WINDOW w AS (PARTITION BY country, province ORDER BY ds)""")
ROLLING_NEW_CASES_SQL = with_totals(""",
n AS (SELECT country, ds, confirmed - COALESCE(lag(confirmed) OVER (PARTITION BY country ORDER BY ds), 0) AS new_confirmed
      FROM country_totals)
SELECT a.country, a.ds, a.new_confirmed, avg(b.new_confirmed) AS avg7, count(*) AS rows7
FROM n a JOIN n b ON b.country IS NOT DISTINCT FROM a.country AND b.ds BETWEEN a.ds - 6 AND a.ds
GROUP BY a.country, a.ds, a.new_confirmed""")
DOUBLING_TIME_SQL = with_totals("""
SELECT a.country, a.ds, a.confirmed,
       CAST(a.ds - (SELECT max(b.ds) FROM country_totals b WHERE b.country IS NOT DISTINCT FROM a.country
                    AND b.ds < a.ds AND b.confirmed <= a.confirmed / 2) AS INTEGER) AS doubling_days
FROM country_totals a WHERE a.confirmed >= 100""")
CASE_FATALITY_RATIO_SQL = with_totals("""
SELECT c.country, c.ds, c.confirmed, c.deaths, CASE WHEN c.confirmed <> 0 THEN c.deaths / c.confirmed END AS cfr
FROM country_totals c JOIN (SELECT country, max(ds) AS ds FROM country_totals GROUP BY country) l
  ON c.country IS NOT DISTINCT FROM l.country AND c.ds = l.ds""")
GROWTH_RATE_FIT_SQL = with_totals("""
SELECT country, last_ds, COUNT(*) AS rows,
       regr_slope(ln(confirmed), CAST(ds - DATE '1970-01-01' AS DOUBLE)) AS growth_rate,
       CASE WHEN regr_slope(ln(confirmed), CAST(ds - DATE '1970-01-01' AS DOUBLE)) > 0
            THEN ln(2) / regr_slope(ln(confirmed), CAST(ds - DATE '1970-01-01' AS DOUBLE)) END AS doubling_days
FROM (SELECT *, max(ds) OVER (PARTITION BY country) AS last_ds FROM country_totals)
WHERE confirmed > 0 AND ds > last_ds - 14
GROUP BY country, last_ds HAVING COUNT(*) >= 3""")
