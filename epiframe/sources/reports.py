"""Daily case reports: two header layouts, revised fetches, one canonical table.

Report rows arrive as two tables, one per header layout, with every field kept
as raw text.  ``report_rows`` stacks them by column name, ``latest_fetch`` keeps
only the newest copy of each daily file, and ``canonical_observations`` trims,
parses and renames places, giving the canonical schema::

    country, province, confirmed, deaths, recovered, ds, lat, lon

Nothing here shuffles the report rows: the newest-fetch filter is a semi-join
against a one-row-per-file table that is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, NameRule, canonical_country, canonical_province, load_rules
from ..functions.text import clean_text, date_from_file_name, decimal_of_trimmed, trim_unicode
from ..session import lookup_table
from .tables import read_table

CANONICAL_COLUMNS = ["country", "province", "confirmed", "deaths", "recovered", "ds", "lat", "lon"]
CANONICAL_SCHEMA = (
    "country string, province string, confirmed double, deaths double, recovered double, "
    "ds date, lat double, lon double"
)
COUNT_FIELDS = ["confirmed", "deaths", "recovered"]
# Report day of a row's file when already known (added by ``latest_fetch``).
REPORT_DAY = "report_day"

# Raw columns shared by both layouts after renaming.
RAW_COLUMNS = [
    "source_file", "fetched_at", "layout", "country_region", "province_state", "admin2",
    "confirmed", "deaths", "recovered", "lat", "lon",
]

# A file holds one day, so the newest-fetch table has one row per calendar day
# of reporting; the bound only guards against malformed file names.


def legacy_rows(legacy: DataFrame) -> DataFrame:
    """Legacy-layout rows in the shared raw shape; their coordinates are always null."""
    return legacy.select(
        "source_file", "fetched_at", F.lit("legacy").alias("layout"),
        "country_region", "province_state", F.lit(None).cast("string").alias("admin2"),
        *COUNT_FIELDS,
        F.lit(None).cast("string").alias("lat"), F.lit(None).cast("string").alias("lon"),
    )


def current_rows(current: DataFrame) -> DataFrame:
    """Current-layout rows in the shared raw shape."""
    return current.select(
        "source_file", "fetched_at", F.lit("current").alias("layout"),
        "country_region", "province_state", "admin2",
        *COUNT_FIELDS,
        F.col("lat").alias("lat"), F.col("long_").alias("lon"),
    )


def report_rows(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Both layouts stacked by column name, every fetch and repeat kept."""
    return legacy_rows(legacy).unionByName(current_rows(current))


def read_report_rows(spark: SparkSession, root: str) -> DataFrame:
    return report_rows(read_table(spark, root, "legacy_reports"), read_table(spark, root, "current_reports"))


def latest_fetches(rows: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and its newest ``fetched_at``."""
    return rows.groupBy("source_file").agg(F.max("fetched_at").alias("latest_fetched_at"))


def latest_fetch(rows: DataFrame) -> DataFrame:
    """Keep only the rows of each file's newest fetch; earlier copies are replaced whole.

    The one-row-per-file table also carries the file's report day
    (``REPORT_DAY``), parsed from the file name once per file rather than once
    per row.  It has one row per file, so the inner join keeps each raw row at
    most once, exactly like a semi-join.
    """
    per_file = latest_fetches(rows).withColumn(REPORT_DAY, date_from_file_name("source_file"))
    latest = lookup_table(per_file, "newest_fetches")
    cond = [rows["source_file"] == latest["source_file"], rows["fetched_at"] == latest["latest_fetched_at"]]
    return rows.join(latest, cond, "inner").drop(latest["source_file"]).drop("latest_fetched_at")


def rules_for(spark: SparkSession, root: str | None) -> tuple[NameRule, ...]:
    """The name rules stored with the data, or the built-in defaults."""
    if root is None:
        return DEFAULT_RULES
    return load_rules(read_table(spark, root, "name_rules"))


def clean_reports(rows: DataFrame, rules: tuple[NameRule, ...] = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim, parse and rename raw report rows into the canonical schema.

    The province rules see the already canonical country.  The work is
    staged in three projections (trim, country rules, province rules) so
    every trimmed value and the canonical country are computed once per row;
    Catalyst keeps the stages apart rather than copy those expressions into
    every branch of the rule chains.  ``keep`` carries extra raw columns
    through (used by audits and the streaming sinks).
    """
    extra = [F.col(c) if isinstance(c, str) else c for c in keep]
    day = F.col(REPORT_DAY) if REPORT_DAY in rows.columns else date_from_file_name("source_file")
    trimmed = rows.select(
        clean_text("country_region").alias("_c0"), clean_text("province_state").alias("_p0"),
        *[trim_unicode(c).alias(f"_t_{c}") for c in (*COUNT_FIELDS, "lat", "lon")],
        day.alias("ds"),
        *extra,
    )
    kept = [c for c in trimmed.columns if not c.startswith("_") and c != "ds"]
    named = trimmed.select("*", canonical_country(F.col("_c0"), rules).alias("country"))
    out = named.select(
        "country",
        canonical_province(F.col("_p0"), F.col("country"), rules).alias("province"),
        *[_decimal(f"_t_{c}").alias(c) for c in COUNT_FIELDS],
        "ds",
        _decimal("_t_lat").alias("lat"),
        _decimal("_t_lon").alias("lon"),
        *kept,
    )
    return out


def _decimal(trimmed: str):
    return decimal_of_trimmed(F.col(trimmed))


def canonical_observations(spark: SparkSession, root: str) -> DataFrame:
    """The canonical observation table over the report tables stored in ``root``."""
    rows = latest_fetch(read_report_rows(spark, root))
    return clean_reports(rows, rules_for(spark, root))


def sort_canonical(df: DataFrame, part_rows: int = 250_000) -> DataFrame:
    """Order stored rows by country, province and day, missing values last.

    Sorted rows compress so well that parts of a fixed size in bytes would hold
    very many of them.  Parts of about ``part_rows`` rows keep the memory of each
    task the same, however large the table is.
    """
    order = [F.asc_nulls_last(c) for c in ("country", "province", "ds")]
    return df.repartitionByRange(df.count() // part_rows + 1, *order).sortWithinPartitions(*order)
