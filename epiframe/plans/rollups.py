"""Canonical observations and their rollups by place, country and day.

``observations`` is the canonical table; every rollup reduces it with one
partially-aggregated shuffle to key x day, and everything downstream works on
that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import active_cases
from ..operators.aggregate import MEASURES, case_totals, key_totals, sum_skip_null_expr, sum_strict, sum_strict_expr
from ..session import new_table_path, staged
from ..sources.reports import CANONICAL_COLUMNS, canonical_observations, sort_canonical
from .sql_common import with_totals

US = "United States"


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The canonical observation table computed from the report tables in ``root``."""
    return canonical_observations(spark, root)


def publish_canonical(obs: DataFrame, path: str) -> DataFrame:
    """Write observations sorted by country, province and day; return the written rows.

    The cleaned rows are staged once, so the sort's sampling pass and its
    shuffle both read typed columns instead of cleaning the raw text twice.
    """
    with staged(obs.select(*CANONICAL_COLUMNS), "canonical_observations") as rows:
        sort_canonical(rows).write.mode("errorifexists").parquet(path)
    return obs.sparkSession.read.parquet(path)


def ingest_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Clean both report layouts into one canonical table and publish it.

    Only the newest fetch of each daily file counts; days without a file add
    nothing.  The published snapshot replaces earlier ones for readers that
    take the newest snapshot, and is ordered by country, province and day with
    missing values last.
    """
    return publish_canonical(observations(spark, root), new_table_path(spark, "canonical_observations"))


def place_totals(obs: DataFrame) -> DataFrame:
    return case_totals(obs, ["country", "province", "ds"])


def country_totals(obs: DataFrame) -> DataFrame:
    return case_totals(obs, ["country", "ds"])


def strict_totals(obs: DataFrame) -> DataFrame:
    return sum_strict(obs, ["country", "ds"], "confirmed")


def country_rollup(obs: DataFrame) -> DataFrame:
    """Country-day totals with both kinds of sum in one pass.

    ``confirmed``, ``deaths`` and ``recovered`` skip missing values (as in
    ``country_totals``) and ``strict_confirmed`` is missing as soon as one
    input is (as in ``strict_totals``), so a job that ranks on one and plots
    the other reads the observations once.
    """
    out = obs.groupBy("country", "ds").agg(*[sum_skip_null_expr(c).alias(c) for c in MEASURES],
                                           sum_strict_expr("confirmed").alias("strict_confirmed"))
    return out.withColumn("active", active_cases("confirmed", "deaths", "recovered"))


def us_place_totals(obs: DataFrame) -> DataFrame:
    return place_totals(obs.where(F.col("country") == US))


def place_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per country, province and day with the four case measures."""
    return place_totals(observations(spark, root))


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per country and day; sums skip missing values and an all-missing sum is 0."""
    return country_totals(observations(spark, root))


def country_daily_strict_totals(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed per country and day, missing as soon as one input is missing."""
    return strict_totals(observations(spark, root))


def state_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """United States province labels with confirmed summed over all days, largest first."""
    return key_totals(us_place_totals(observations(spark, root)), "province", "confirmed", "n")


def global_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Worldwide totals per day with the number of distinct reporting places."""
    obs = observations(spark, root)
    per_place = place_totals(obs)
    return (per_place.groupBy("ds")
            .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"),
                 F.sum("recovered").alias("recovered"), F.count(F.lit(1)).alias("places"))
            .select("ds", "confirmed", "deaths", "recovered",
                    (F.col("confirmed") - (F.col("deaths") + F.col("recovered"))).alias("active"),
                    "places"))


def repeated_place_days(spark: SparkSession, root: str) -> DataFrame:
    """Places with more than one observation on one day, which rollups add together."""
    obs = observations(spark, root)
    return (obs.groupBy("country", "province", "ds")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("confirmed").alias("distinct_confirmed"),
                 F.sum("confirmed").alias("confirmed_sum"))
            .where(F.col("rows") >= 2))


def latest_place_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each place's most recent daily totals."""
    from ..operators.windows import latest_rows
    return latest_rows(place_totals(observations(spark, root)), ["country", "province"], "ds").select(
        "country", "province", "ds", "confirmed", "deaths", "recovered", "active")


def weekly_country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each country's confirmed count at the end of each Monday-based week, and its increase."""
    from pyspark.sql import Window
    daily = country_totals(observations(spark, root))
    weekly = (daily.withColumn("week_start", F.date_trunc("week", "ds").cast("date"))
              .groupBy("country", "week_start")
              .agg(F.max_by(F.struct("ds", "confirmed"), "ds").alias("last")))
    w = Window.partitionBy("country").orderBy("week_start")
    return weekly.select(
        "country", "week_start", F.col("last.ds").alias("last_ds"), F.col("last.confirmed").alias("confirmed"),
        (F.col("last.confirmed") - F.lag("last.confirmed").over(w)).alias("new_confirmed"))


OBSERVATIONS_SQL = with_totals(
    "SELECT country, province, confirmed, deaths, recovered, ds, lat, lon FROM obs")
PLACE_DAILY_TOTALS_SQL = with_totals("SELECT * FROM place_totals")
COUNTRY_DAILY_TOTALS_SQL = with_totals("SELECT * FROM country_totals")
COUNTRY_DAILY_STRICT_TOTALS_SQL = with_totals("SELECT * FROM strict_totals")
STATE_LABEL_AUDIT_SQL = with_totals(
    "SELECT province, SUM(confirmed) AS n FROM us_totals GROUP BY province ORDER BY n DESC NULLS LAST")
GLOBAL_DAILY_TOTALS_SQL = with_totals("""
SELECT ds, SUM(confirmed) AS confirmed, SUM(deaths) AS deaths, SUM(recovered) AS recovered,
       SUM(confirmed) - (SUM(deaths) + SUM(recovered)) AS active, COUNT(*) AS places
FROM place_totals GROUP BY ds""")
REPEATED_PLACE_DAYS_SQL = with_totals("""
SELECT country, province, ds, COUNT(*) AS rows, COUNT(DISTINCT confirmed) AS distinct_confirmed,
       SUM(confirmed) AS confirmed_sum
FROM obs GROUP BY country, province, ds HAVING COUNT(*) >= 2""")
LATEST_PLACE_SNAPSHOT_SQL = with_totals("""
SELECT p.country, p.province, p.ds, p.confirmed, p.deaths, p.recovered, p.active
FROM place_totals p
JOIN (SELECT country, province, max(ds) AS ds FROM place_totals GROUP BY country, province) l
  ON p.country IS NOT DISTINCT FROM l.country AND p.province IS NOT DISTINCT FROM l.province AND p.ds = l.ds""")
WEEKLY_COUNTRY_TOTALS_SQL = with_totals("""
SELECT country, week_start, last_ds, confirmed,
       confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY week_start) AS new_confirmed
FROM (SELECT country, CAST(date_trunc('week', ds) AS DATE) AS week_start, max(ds) AS last_ds,
             arg_max(confirmed, ds) AS confirmed
      FROM country_totals GROUP BY country, CAST(date_trunc('week', ds) AS DATE)) w""")
