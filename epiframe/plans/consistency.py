"""County and state counts from two sources, adjusted so that they add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import lookup_table
from ..sources.tables import read_table
from .counties import county_day_series
from .rollups import observations, us_place_totals
from .sql_common import with_totals


def reconciled(counties: DataFrame, states: DataFrame) -> DataFrame:
    """Change all values of a state's day as little as possible, so that its counties add up to its total.

    ``counties`` has ``state, ds, county, cases`` and ``states`` has ``state, ds,
    total``.  The changes minimise the sum of squared changes, each divided by
    the old value.  That spreads the difference in proportion: with counties
    that sum to C and a total of T, every county is scaled by 2T / (T + C) and
    the total by 2C / (T + C).  No value gets negative, and zeros stay zero.
    """
    sums = counties.groupBy("state", "ds").agg(F.sum("cases").alias("sum"))
    both = sums.join(states, ["state", "ds"])
    scale = F.coalesce(F.try_divide(2 * F.col("total"), F.col("total") + F.col("sum")), F.lit(0.0))
    new_total = F.coalesce(F.try_divide(2 * F.col("sum"), F.col("total") + F.col("sum")) * F.col("total"), F.lit(0.0))
    factors = both.select("state", "ds", scale.alias("scale"), new_total.alias("adjusted_total"))
    return (counties.join(factors, ["state", "ds"])
            .select("state", "ds", "county", "cases", (F.col("cases") * F.col("scale")).alias("adjusted_cases"), "adjusted_total"))


def consistent_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """County counts and state totals of the United States that add up on every day both sources cover.

    The state totals are written before the joins, since these would otherwise
    test every report row for a state's name by all name rules at once.
    """
    counties = (county_day_series(read_table(spark, root, "county_series"))
                .select("state", F.col("date").alias("ds"), "county", F.greatest(F.col("cases").cast("double"), F.lit(0.0)).alias("cases")))
    states = lookup_table(us_place_totals(observations(spark, root)).select(
        F.col("province").alias("state"), "ds", F.greatest("confirmed", F.lit(0.0)).alias("total")), "state_totals")
    return reconciled(counties, states)


CONSISTENT_STATE_TOTALS_SQL = with_totals(""",
counties AS (
  SELECT state, date AS ds, county, CAST(greatest(max(cases), 0) AS DOUBLE) AS cases FROM county_series GROUP BY state, date, county
),
sums AS (
  SELECT c.state, c.ds, sum(c.cases) AS c, any_value(greatest(u.confirmed, 0)) AS t
  FROM counties c JOIN us_totals u ON u.province = c.state AND u.ds = c.ds GROUP BY c.state, c.ds
)
SELECT state, ds, county, cases, CASE WHEN t + c = 0 THEN 0 ELSE cases * 2 * t / (t + c) END AS adjusted_cases,
       CASE WHEN t + c = 0 THEN 0 ELSE 2 * t * c / (t + c) END AS adjusted_total
FROM counties JOIN sums USING (state, ds)""")
