"""Jobs that look back: versions of published totals, past forecast errors, likeness of growth curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregate import sum_skip_null_expr
from ..sources.reports import clean_reports, read_report_rows, rules_for
from .rankings import THRESHOLD
from .rollups import country_totals, observations
from .sql_common import with_totals
from .trajectories import align_at_crossing


def total_versions(rows: DataFrame) -> DataFrame:
    """Each country's total of a day with the time span in which it was the newest one.

    ``rows`` are cleaned report rows of all fetches with ``source_file`` and
    ``fetched_at``.  After one rollup per fetch, a window partition holds the
    fetches of one file, at most a row per country and fetch.
    """
    totals = rows.groupBy("source_file", "fetched_at", "country", "ds").agg(sum_skip_null_expr("confirmed").alias("confirmed"))
    of_file = Window.partitionBy("source_file")
    numbered = totals.withColumn("nth", F.dense_rank().over(of_file.orderBy("fetched_at")))
    ends = numbered.withColumn("next_at", F.min("fetched_at").over(of_file.orderBy("nth").rangeBetween(1, 1)))
    series = Window.partitionBy("source_file", "country").orderBy("nth")
    same = (F.lag("nth").over(series) == F.col("nth") - 1) & (F.lag("confirmed").over(series) == F.col("confirmed"))
    runs = (ends.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(series)))
    return (runs.groupBy("source_file", "country", "ds", "run")
            .agg(F.min("confirmed").alias("confirmed"), F.min("fetched_at").alias("valid_from"),
                 F.max_by("next_at", "nth").alias("valid_to"))
            .select("country", "ds", "confirmed", "valid_from", "valid_to"))


def country_total_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each country's daily confirmed total, to reproduce charts from before a revision."""
    return total_versions(clean_reports(read_report_rows(spark, root), rules_for(spark, root), keep=("source_file", "fetched_at")))


def backtest(daily: DataFrame, horizon: int = 7, lookback: int = 7) -> DataFrame:
    """Mean absolute error of ``series.forecast_of`` started on every past day, against repeating the last total."""
    days = daily.where("ds is not null").select("country", "confirmed", F.unix_date("ds").alias("day"))
    order = Window.partitionBy("country").orderBy("day")
    known = days.withColumn("first", F.min(F.struct("day", "confirmed")).over(order.rangeBetween(-lookback, 0)))
    # One row per country and day, so a frame of one day holds the target's total or nothing.
    targets = [F.struct(F.lit(h).alias("horizon"), F.max("confirmed").over(order.rangeBetween(h, h)).alias("actual"))
               for h in range(1, horizon + 1)]
    span = F.col("day") - F.col("first.day")
    slope = F.when(span > 0, F.greatest(F.lit(0.0), (F.col("confirmed") - F.col("first.confirmed")) / span)).otherwise(0.0)
    return (known.select("country", "confirmed", slope.alias("slope"), F.array(*targets).alias("targets"))
            .select("country", "confirmed", "slope", F.inline("targets")).where("actual is not null")
            .groupBy("country", "horizon")
            .agg(F.count("*").alias("comparisons"), F.avg(F.abs(F.col("actual") - F.col("confirmed"))).alias("naive_error"),
                 F.avg(F.abs(F.col("actual") - F.col("confirmed") - F.col("horizon") * F.col("slope"))).alias("forecast_error")))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the seven-day case forecasts would have missed in the past, by country and days ahead."""
    return backtest(country_totals(observations(spark, root)))


def curve_distances(aligned: DataFrame) -> DataFrame:
    """Root mean square difference of log totals for every two countries, over the positions both curves have."""
    curves = aligned.where("country is not null").select("country", "rn", F.ln(F.greatest("confirmed", F.lit(1.0))).alias("log"))
    return (curves.toDF("country_a", "rn", "log_a").join(curves.toDF("country_b", "rn", "log_b"), "rn").where("country_a < country_b")
            .groupBy("country_a", "country_b")
            .agg(F.count("*").alias("points"), F.sqrt(F.avg((F.col("log_a") - F.col("log_b")) ** 2)).alias("distance")))


def trajectory_distances(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """How alike the growth curves of every two countries are, counted from the day each reached the threshold."""
    return curve_distances(align_at_crossing(country_totals(observations(spark, root)), "country", threshold))


FORECAST_BACKTEST_SQL = with_totals(""",
origins AS (
  SELECT c.country, c.ds, c.confirmed, min(p.ds) AS first_ds, arg_min(p.confirmed, p.ds) AS first_confirmed
  FROM country_totals c
  JOIN country_totals p ON c.country IS NOT DISTINCT FROM p.country AND p.ds BETWEEN c.ds - 7 AND c.ds
  GROUP BY ALL
),
compared AS (
  SELECT o.country, CAST(t.ds - o.ds AS INTEGER) AS horizon, t.confirmed AS actual, o.confirmed,
         CASE WHEN o.ds > o.first_ds THEN greatest(0, (o.confirmed - o.first_confirmed) / (o.ds - o.first_ds)) ELSE 0 END AS slope
  FROM origins o
  JOIN country_totals t ON o.country IS NOT DISTINCT FROM t.country AND t.ds BETWEEN o.ds + 1 AND o.ds + 7
)
SELECT country, horizon, count(*) AS comparisons, avg(abs(actual - confirmed)) AS naive_error,
       avg(abs(actual - (confirmed + horizon * slope))) AS forecast_error
FROM compared GROUP BY country, horizon""")
TRAJECTORY_DISTANCES_SQL = with_totals(""",
curves AS (
  SELECT c.country, ln(greatest(c.confirmed, 1)) AS v, row_number() OVER (PARTITION BY c.country ORDER BY c.ds) AS rn
  FROM country_totals c
  JOIN (SELECT country, min(ds) AS first_ds FROM country_totals WHERE confirmed >= 100 GROUP BY country) x
    ON c.country = x.country AND c.ds >= x.first_ds
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS points, sqrt(avg((a.v - b.v) ** 2)) AS distance
FROM curves a JOIN curves b ON a.rn = b.rn AND a.country < b.country GROUP BY a.country, b.country""")
