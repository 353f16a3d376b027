"""Series aligned at the day each place reached a threshold, for the comparison charts.

The crossing day is computed as a window minimum over each country's daily
series (one partition per country, at most one row per day), which replaces a
self-join of the rollup with its own crossing table.  The top list has at most
``n`` rows and is broadcast; the anchor horizon is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.chart_data import pack_series, stack_bands
from ..operators.joins import keep_members
from ..operators.reshape import unpivot_metrics
from ..operators.windows import series_ordinal
from ..session import new_table_path, staged
from .rankings import THRESHOLD, top_leader_rows_of, top_peak_rows_of
from .rollups import country_rollup, country_totals, observations, us_place_totals
from .sql_common import with_totals


def align_at_crossing(daily: DataFrame, key: str, threshold: float = THRESHOLD, start: str = "first_ds") -> DataFrame:
    """Rows on or after each key's first day at or above ``threshold``, numbered by ``rn``."""
    w = Window.partitionBy(key)
    crossed = daily.withColumn(start, F.min(F.when(F.col("confirmed") >= threshold, F.col("ds"))).over(w))
    kept = crossed.where(F.col("ds") >= F.col(start))
    return series_ordinal(kept, key, "ds", "rn")


def aligned_top_of(rollup: DataFrame, n: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """Top countries' series from their crossing day, clipped to the anchor country's length.

    ``rollup`` is ``country_rollup`` output: the top list ranks strict sums,
    the series use the sums that skip missing values.  The anchor is the top
    country that crossed last (ties by name); its series length is the
    horizon for every country.
    """
    strict = rollup.select("country", "ds", F.col("strict_confirmed").alias("confirmed"))
    members = F.broadcast(top_peak_rows_of(strict, n).select("country").distinct())
    daily = keep_members(rollup.drop("strict_confirmed"), members, "country")
    aligned = align_at_crossing(daily, "country", threshold).select("country", "ds", "confirmed", "first_ds", "rn")
    spans = aligned.groupBy("country").agg(F.max("first_ds").alias("first_ds"), F.max("rn").alias("horizon"))
    anchor = spans.orderBy(F.desc("first_ds"), F.asc_nulls_last("country")).limit(1).select("horizon")
    return aligned.where(F.col("rn") <= anchor.scalar())


def aligned_top_countries(obs: DataFrame, n: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """``aligned_top_of`` over the observations."""
    return aligned_top_of(country_rollup(obs), n, threshold)


def country_trajectories(spark: SparkSession, root: str, n: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """Publish the aligned, clipped series of the top countries and return them.

    The top list, the series and the anchor horizon all read the country-day
    rollup, which is staged once (one row per country and day) so the report
    rows are scanned and cleaned a single time.
    """
    path = new_table_path(spark, "country_trajectories")
    with staged(country_rollup(observations(spark, root)), "country_rollup") as rollup:
        aligned_top_of(rollup, n, threshold).write.parquet(path)
    return spark.read.parquet(path)


def aligned_states_of(us: DataFrame, n: int = 7, threshold: float = THRESHOLD) -> DataFrame:
    """Leading provinces of United States place-day totals aligned at their crossing day, no horizon clip."""
    members = F.broadcast(top_leader_rows_of(us, n).select("province").distinct())
    daily = keep_members(us, members, "province")
    aligned = align_at_crossing(daily, "province", threshold, "min_ds")
    return aligned.select("ds", "province", "confirmed", "deaths", "recovered", "active", "min_ds", "rn")


def aligned_states(obs: DataFrame, n: int = 7, threshold: float = THRESHOLD) -> DataFrame:
    """Leading United States provinces aligned at their crossing day, no horizon clip."""
    return aligned_states_of(us_place_totals(obs), n, threshold)


def state_trajectories(spark: SparkSession, root: str, n: int = 7, threshold: float = THRESHOLD) -> DataFrame:
    """Publish the aligned series of the leading United States provinces and return them.

    The leaders and the series both read the province-day rollup, staged
    once so the report rows are cleaned a single time.
    """
    path = new_table_path(spark, "state_trajectories")
    with staged(us_place_totals(observations(spark, root)), "us_place_totals") as us:
        aligned_states_of(us, n, threshold).write.parquet(path)
    return spark.read.parquet(path)


def composition_of(rollup: DataFrame, n: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """Aligned totals of the top countries by metric, from ``country_rollup`` output."""
    strict = rollup.select("country", "ds", F.col("strict_confirmed").alias("confirmed"))
    members = F.broadcast(top_peak_rows_of(strict, n).select("country").distinct())
    aligned = align_at_crossing(keep_members(rollup.drop("strict_confirmed"), members, "country"), "country", threshold)
    return unpivot_metrics(aligned, ["country", "rn"], ["active", "deaths", "recovered"])


def case_composition(spark: SparkSession, root: str, n: int = 10, threshold: float = THRESHOLD) -> DataFrame:
    """Publish each top country's aligned totals split into active, deaths and recovered (long form), and return them."""
    path = new_table_path(spark, "case_composition")
    with staged(country_rollup(observations(spark, root)), "country_rollup") as rollup:
        composition_of(rollup, n, threshold).write.parquet(path)
    return spark.read.parquet(path)


def aligned_series_all(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every country's series from the day it reached the threshold, no top list or clip."""
    aligned = align_at_crossing(country_totals(observations(spark, root)), "country", threshold)
    return aligned.select("country", "ds", "confirmed", "first_ds", "rn",
                          F.datediff("ds", "first_ds").alias("days_since"))


def packed_country_series(spark: SparkSession, root: str) -> DataFrame:
    """One ordered list of (rn, confirmed) points per top country, for line charts.

    Packs the published trajectories table, so the reports are cleaned once
    and the charts read exactly the rows that were published.
    """
    packed = pack_series(country_trajectories(spark, root), "country", "rn", "confirmed")
    return packed.select("country", "points",
                         F.size("points").cast("bigint").alias("n_points"),
                         F.element_at("points", -1)["confirmed"].alias("last_confirmed"))


def composition_bands(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper bound of each metric's band in the stacked composition chart."""
    return stack_bands(case_composition(spark, root), ["country", "rn"], "metric", "value")


# Top countries, crossings and aligned rows, written as an explicit crossing
# table joined back (the Spark job uses a window minimum instead).
_ALIGNED = """,
top_members AS (
  SELECT DISTINCT country FROM (
    SELECT s.country, s.ds, s.confirmed FROM strict_totals s
    JOIN (SELECT country, max(confirmed) AS m FROM strict_totals GROUP BY country) p
      ON s.country IS NOT DISTINCT FROM p.country AND s.confirmed = p.m
    ORDER BY s.confirmed DESC, s.country ASC NULLS LAST, s.ds ASC LIMIT 10)
),
crossings AS (
  SELECT country, min(ds) AS first_ds FROM country_totals WHERE confirmed >= 100 GROUP BY country
),
aligned AS (
  SELECT c.*, x.first_ds, row_number() OVER (PARTITION BY c.country ORDER BY c.ds) AS rn
  FROM country_totals c
  JOIN crossings x ON c.country IS NOT DISTINCT FROM x.country
  JOIN top_members t ON c.country IS NOT DISTINCT FROM t.country
  WHERE c.ds >= x.first_ds
),
anchor AS (
  SELECT max(rn) AS horizon FROM aligned WHERE country IS NOT DISTINCT FROM (
    SELECT country FROM aligned GROUP BY country ORDER BY max(first_ds) DESC, country ASC NULLS LAST LIMIT 1)
),
clipped AS (
  SELECT country, ds, confirmed, first_ds, rn FROM aligned WHERE rn <= (SELECT horizon FROM anchor)
)
"""

COUNTRY_TRAJECTORIES_SQL = with_totals(_ALIGNED + "SELECT * FROM clipped")
CASE_COMPOSITION_SQL = with_totals(_ALIGNED + """
SELECT country, rn, metric, value FROM (
  SELECT country, rn, 'active' AS metric, active AS value FROM aligned
  UNION ALL SELECT country, rn, 'deaths', deaths FROM aligned
  UNION ALL SELECT country, rn, 'recovered', recovered FROM aligned)""")
COMPOSITION_BANDS_SQL = with_totals(_ALIGNED + """
SELECT country, rn, metric, value, upper - value AS lower, upper FROM (
  SELECT *, SUM(value) OVER (PARTITION BY country, rn ORDER BY metric
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper
  FROM (SELECT country, rn, 'active' AS metric, active AS value FROM aligned
        UNION ALL SELECT country, rn, 'deaths', deaths FROM aligned
        UNION ALL SELECT country, rn, 'recovered', recovered FROM aligned))""")
PACKED_COUNTRY_SERIES_SQL = with_totals(_ALIGNED + """
SELECT country, list({'rn': rn, 'confirmed': confirmed} ORDER BY rn) AS points, COUNT(*) AS n_points,
       arg_max(confirmed, rn) AS last_confirmed
FROM clipped GROUP BY country""")
ALIGNED_SERIES_ALL_SQL = with_totals(""",
crossings AS (
  SELECT country, min(ds) AS first_ds FROM country_totals WHERE confirmed >= 100 GROUP BY country
)
SELECT c.country, c.ds, c.confirmed, x.first_ds,
       row_number() OVER (PARTITION BY c.country ORDER BY c.ds) AS rn,
       CAST(c.ds - x.first_ds AS INTEGER) AS days_since
FROM country_totals c JOIN crossings x ON c.country IS NOT DISTINCT FROM x.country
WHERE c.ds >= x.first_ds""")
STATE_TRAJECTORIES_SQL = with_totals(""",
leaders AS (
  SELECT u.ds, u.province, u.confirmed FROM us_totals u
  JOIN (SELECT ds, max(confirmed) AS m FROM us_totals GROUP BY ds) l ON u.ds = l.ds AND u.confirmed = l.m
  ORDER BY u.confirmed DESC, u.ds ASC, u.province ASC NULLS LAST LIMIT 7
),
members AS (SELECT DISTINCT province FROM leaders),
crossings AS (SELECT province, min(ds) AS min_ds FROM us_totals WHERE confirmed >= 100 GROUP BY province)
SELECT u.ds, u.province, u.confirmed, u.deaths, u.recovered, u.active, x.min_ds,
       row_number() OVER (PARTITION BY u.province ORDER BY u.ds) AS rn
FROM us_totals u
JOIN members m ON u.province IS NOT DISTINCT FROM m.province
JOIN crossings x ON u.province IS NOT DISTINCT FROM x.province
WHERE u.ds >= x.min_ds""")
