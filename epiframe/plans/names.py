"""Place labels that name rules do not unite yet: near-equal spellings and probable renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import inner_join_keys, null_safe_join
from ..operators.similar_text import similar_pairs
from ..session import lookup_table, published
from .rollups import observations, place_totals
from .sql_common import with_totals

#: Characters that do not count when labels are compared.
PUNCTUATION = r"[^\p{L}\p{Nd}]"


def label_days(obs: DataFrame) -> DataFrame:
    """``field, scope, label, rows, days``: each country label, and each province label within its country.

    The days are gathered by place, so the shuffle moves at most one row per
    place and task.  A country's days are then those of its places.
    """
    by_place = obs.groupBy("country", "province").agg(F.count(F.lit(1)).alias("rows"), F.collect_set("ds").alias("days"))
    places = lookup_table(by_place, "place_days")
    provinces = places.where("province is not null").select(
        F.lit("province").alias("field"), F.col("country").alias("scope"), F.col("province").alias("label"), "rows", "days")
    known = places.where("country is not null")
    days = known.select("country", F.explode_outer("days").alias("ds")).distinct().groupBy("country").agg(F.collect_list("ds").alias("days"))
    countries = known.groupBy("country").agg(F.sum("rows").alias("rows")).join(days, "country").select(
        F.lit("country").alias("field"), F.lit(None).cast("string").alias("scope"), F.col("country").alias("label"), "rows", "days")
    return countries.unionByName(provinces)


def suggested_rules(labels: DataFrame, most: int = 2) -> DataFrame:
    """Labels of one field that are spelled almost alike, from ``label_days``; the one with more rows is suggested."""
    known = labels.withColumn("plain", F.regexp_replace(F.lower("label"), PUNCTUATION, ""))
    pairs = similar_pairs(known, ["field", "scope"], "label", "plain", most)
    for side in "ab":
        own = known.select("field", "scope", F.col("label").alias(side), F.col("rows").alias(f"rows_{side}"), F.col("days").alias(f"days_{side}"))
        pairs = inner_join_keys(pairs, own)
    # Of equally common labels the lesser one, which is a, is suggested.
    a_wins = F.col("rows_a") >= F.col("rows_b")
    return pairs.select("field", F.col("scope").alias("country"), F.when(a_wins, F.col("b")).otherwise(F.col("a")).alias("label"),
                        F.when(a_wins, F.col("a")).otherwise(F.col("b")).alias("suggestion"), "distance",
                        F.size(F.array_intersect("days_a", "days_b")).cast("long").alias("shared_days"))


def suggested_name_rules(spark: SparkSession, root: str) -> DataFrame:
    """Country and province labels within two edits of another one, as candidates for new name rules."""
    return published(label_days(observations(spark, root)), "suggested_name_rules", suggested_rules)


def series_ends(places: DataFrame) -> DataFrame:
    """One row per place with the first and the last day of its series and their counts."""
    return places.where("ds is not null").groupBy("country", "province").agg(
        F.max("ds").alias("last_ds"), F.max_by("confirmed", "ds").alias("last_confirmed"),
        F.min("ds").alias("first_ds"), F.min_by("confirmed", "ds").alias("first_confirmed"))


def renames(ends: DataFrame, most_days: int = 7, least: float = 100.0, tolerance: float = 0.1) -> DataFrame:
    """Places whose series ends up to ``most_days`` before a similar series of another name begins, from ``series_ends``.

    Old and new place share either the country or the province; the join is on
    the shared name and the day.
    """

    def sides(kept: str, changed: str) -> DataFrame:
        old = (ends.where(F.col("last_confirmed") >= least)
               .select(F.col(kept).alias("kept"), F.col(changed).alias("old"), "last_ds", "last_confirmed",
                       F.explode(F.sequence(F.date_add("last_ds", 1), F.date_add("last_ds", most_days))).alias("first_ds")))
        new = ends.select(F.col(kept).alias("kept"), "first_ds", F.col(changed).alias("new"), "first_confirmed")
        close = F.abs(F.col("first_confirmed") - F.col("last_confirmed")) <= tolerance * F.col("last_confirmed")
        return (null_safe_join(old, new, ["kept", "first_ds"]).where(~F.col("old").eqNullSafe(F.col("new")) & close)
                .select(F.col("kept" if kept == "country" else "old").alias("old_country"), F.col("old" if kept == "country" else "kept").alias("old_province"),
                        F.col("kept" if kept == "country" else "new").alias("new_country"), F.col("new" if kept == "country" else "kept").alias("new_province"),
                        "last_ds", "first_ds", "last_confirmed", "first_confirmed"))
    return sides("country", "province").unionByName(sides("province", "country"))


def renamed_places(spark: SparkSession, root: str) -> DataFrame:
    """Probable renames that lack a name rule: one series ends where another begins at about the same count."""
    return published(series_ends(place_totals(observations(spark, root))), "renamed_places", renames)


RENAMED_PLACES_SQL = with_totals(""",
ends AS (
  SELECT country, province, max(ds) AS last_ds, arg_max(confirmed, ds) AS last_confirmed, min(ds) AS first_ds,
         arg_min(confirmed, ds) AS first_confirmed
  FROM place_totals GROUP BY country, province
)
SELECT o.country AS old_country, o.province AS old_province, n.country AS new_country, n.province AS new_province,
       o.last_ds, n.first_ds, o.last_confirmed, n.first_confirmed
FROM ends o JOIN ends n ON n.first_ds BETWEEN o.last_ds + 1 AND o.last_ds + 7
WHERE (o.country IS NOT DISTINCT FROM n.country) <> (o.province IS NOT DISTINCT FROM n.province)
  AND o.last_confirmed >= 100 AND abs(n.first_confirmed - o.last_confirmed) <= 0.1 * o.last_confirmed""")
