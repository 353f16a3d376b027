"""Peaks, leaders, crossings and ranks over the daily rollups.

All of these run on the key x day rollup, never on raw rows.  Top-k steps are
planned as TakeOrderedAndProject, so only each partition's own top rows reach
the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregate import first_crossing
from ..operators.topk import top_entities, top_rows
from ..operators.windows import peak_rows, period_leaders
from .rollups import country_totals, observations, strict_totals, us_place_totals
from .sql_common import with_totals

THRESHOLD = 100.0


def top_peak_rows_of(strict: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest country-day peaks of strict totals; a plateau takes several slots."""
    peaks = peak_rows(strict, "country", "confirmed")
    return top_rows(peaks, "confirmed", ["country", "ds"], n).select("country", "ds", "confirmed")


def leaders_of(us: DataFrame) -> DataFrame:
    return period_leaders(us, "ds", "confirmed").select("ds", "province", "confirmed")


def top_leader_rows_of(us: DataFrame, n: int = 7) -> DataFrame:
    return top_rows(leaders_of(us), "confirmed", ["ds", "province"], n)


def top_peak_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten largest country-day peaks of strictly summed confirmed cases."""
    return top_peak_rows_of(strict_totals(observations(spark, root)), n)


def top_countries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest peak daily total, each once, ranked."""
    return top_entities(country_totals(observations(spark, root)), "country", "confirmed", n)


def country_peak_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every country's days at its maximum strict total; ties stay."""
    return peak_rows(strict_totals(observations(spark, root)), "country", "confirmed").select(
        "country", "ds", "confirmed")


def daily_leading_states(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the United States province or provinces with the most confirmed cases."""
    return leaders_of(us_place_totals(observations(spark, root)))


def top_leader_rows(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """The seven largest day-leader rows; one province may fill several slots."""
    return top_leader_rows_of(us_place_totals(observations(spark, root)), n)


def country_first_crossings(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Each country's first day with a daily total at or above the threshold."""
    return first_crossing(country_totals(observations(spark, root)), "country", "ds", "confirmed", threshold)


def state_first_crossings(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Each United States province's first day with at least 100 confirmed cases."""
    return first_crossing(us_place_totals(observations(spark, root)), "province", "ds", "confirmed",
                          threshold, "min_ds")


def daily_country_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by confirmed cases on every day; ties share a rank."""
    daily = country_totals(observations(spark, root))
    # One window partition per day holds that day's countries only.
    w = Window.partitionBy("ds").orderBy(F.desc_nulls_last("confirmed"))
    return daily.select("ds", "country", "confirmed", F.rank().over(w).cast("bigint").alias("rank"))


def top_states(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """The ``n`` United States provinces with the highest peak daily total, each once."""
    return top_entities(us_place_totals(observations(spark, root)), "province", "confirmed", n)


TOP_PEAK_ROWS_SQL = with_totals("""
SELECT s.country, s.ds, s.confirmed FROM strict_totals s
JOIN (SELECT country, max(confirmed) AS m FROM strict_totals GROUP BY country) p
  ON s.country IS NOT DISTINCT FROM p.country AND s.confirmed = p.m
ORDER BY s.confirmed DESC, s.country ASC NULLS LAST, s.ds ASC LIMIT 10""")
TOP_COUNTRIES_SQL = with_totals("""
SELECT country, peak, row_number() OVER (ORDER BY peak DESC, country ASC NULLS LAST) AS rank
FROM (SELECT country, max(confirmed) AS peak FROM country_totals GROUP BY country)
ORDER BY peak DESC, country ASC NULLS LAST LIMIT 10""")
COUNTRY_PEAK_ROWS_SQL = with_totals("""
SELECT s.country, s.ds, s.confirmed FROM strict_totals s
JOIN (SELECT country, max(confirmed) AS m FROM strict_totals GROUP BY country) p
  ON s.country IS NOT DISTINCT FROM p.country AND s.confirmed = p.m""")
DAILY_LEADING_STATES_SQL = with_totals("""
SELECT u.ds, u.province, u.confirmed FROM us_totals u
JOIN (SELECT ds, max(confirmed) AS m FROM us_totals GROUP BY ds) l ON u.ds = l.ds AND u.confirmed = l.m""")
TOP_LEADER_ROWS_SQL = with_totals("""
SELECT u.ds, u.province, u.confirmed FROM us_totals u
JOIN (SELECT ds, max(confirmed) AS m FROM us_totals GROUP BY ds) l ON u.ds = l.ds AND u.confirmed = l.m
ORDER BY u.confirmed DESC, u.ds ASC, u.province ASC NULLS LAST LIMIT 7""")
COUNTRY_FIRST_CROSSINGS_SQL = with_totals(
    "SELECT country, min(ds) AS first_ds FROM country_totals WHERE confirmed >= 100 GROUP BY country")
STATE_FIRST_CROSSINGS_SQL = with_totals(
    "SELECT province, min(ds) AS min_ds FROM us_totals WHERE confirmed >= 100 GROUP BY province")
DAILY_COUNTRY_RANKS_SQL = with_totals("""
SELECT ds, country, confirmed, rank() OVER (PARTITION BY ds ORDER BY confirmed DESC) AS rank
FROM country_totals""")
TOP_STATES_SQL = with_totals("""
SELECT province, peak, row_number() OVER (ORDER BY peak DESC, province ASC NULLS LAST) AS rank
FROM (SELECT province, max(confirmed) AS peak FROM us_totals GROUP BY province)
ORDER BY peak DESC, province ASC NULLS LAST LIMIT 7""")
