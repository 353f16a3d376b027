"""How much recent totals will still change, judged by how earlier ones were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import utc_date
from ..sources.reports import clean_reports, read_report_rows, rules_for
from .history import total_versions

DAY_MICROS = 86_400_000_000


def expected_totals(versions: DataFrame, now: DataFrame, settled_after: int = 60) -> DataFrame:
    """Recent totals scaled by the growth that settled days showed after the same time.

    ``versions`` is the output of ``history.total_versions`` and ``now`` has one
    row, the time of the newest fetch.  A report day is settled once it is
    ``settled_after`` days old.  For a recent day of some age, the settled days'
    totals at that age are compared with their final ones.

    All versions of a country's totals are gathered in one row: at most one per
    day and fetch of its file, however many places it has.
    """
    current = F.sum(F.when(F.col("valid_to").isNull(), F.col("confirmed"))).over(Window.partitionBy("country", "ds"))
    version = F.struct(F.unix_date("ds").alias("day"), "confirmed", "final", F.unix_micros("valid_from").alias("from"),
                       F.unix_micros("valid_to").alias("to"))
    today, instant = F.unix_date(utc_date(now.scalar())), F.unix_micros(now.scalar())
    countries = (versions.where("ds is not null").withColumn("final", current).where("final is not null")
                 .groupBy("country").agg(F.collect_list(version).alias("versions"))
                 .withColumn("today", today).withColumn("now", instant))
    settled = F.filter("versions", lambda v: F.col("today") - v["day"] >= settled_after)
    opened = F.filter("versions", lambda v: F.col("today") - v["day"] < settled_after)
    recent = (countries.select("country", "today", "now", settled.alias("settled"),
                               F.explode(F.array_distinct(F.transform(opened, lambda v: F.struct(v["day"].alias("day"), v["final"].alias("final"))))
                               ).alias("row"))
              .select("country", "today", "now", "settled", "row.day", "row.final"))

    def known_at_that_age(v):
        then = F.col("now") - (F.col("day") - v["day"]).cast("long") * DAY_MICROS
        return (v["from"] <= then) & (v["to"].isNull() | (v["to"] > then))

    early = F.filter("settled", known_at_that_age)
    sums = F.aggregate(early, F.struct(F.lit(0.0).alias("early"), F.lit(0.0).alias("final")),
                       lambda acc, v: F.struct((acc["early"] + v["confirmed"]).alias("early"), (acc["final"] + v["final"]).alias("final")))
    return (recent.withColumn("sums", sums)
            .withColumn("factor", F.try_divide("sums.final", F.nullif("sums.early", F.lit(0.0))))
            .select("country", F.date_from_unix_date("day").alias("ds"), (F.col("today") - F.col("day")).alias("age"),
                    F.col("final").alias("confirmed"), "factor", (F.col("final") * F.col("factor")).alias("expected_confirmed")))


def expected_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each country's recent totals, and what they will probably be once late reports are in."""
    rows = read_report_rows(spark, root)
    versions = total_versions(clean_reports(rows, rules_for(spark, root), keep=("source_file", "fetched_at")))
    return expected_totals(versions, rows.agg(F.max("fetched_at")))
