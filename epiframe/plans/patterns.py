"""Weekly reporting patterns, and the types that readers of published CSV files will see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.reshape import pivot_values
from ..session import new_table_path
from ..sources.csv import csv_sink, inferred_csv_scan
from .rollups import country_totals, observations
from .sql_common import with_totals

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekday_means(daily: DataFrame) -> DataFrame:
    """One row per country with its mean number of new cases on each weekday, first days left out."""
    by_day = Window.partitionBy("country").orderBy("ds")
    later = (daily.where("ds is not null").withColumn("new", F.col("confirmed") - F.lag("confirmed").over(by_day)).where("new is not null"))
    means = (later.groupBy("country", F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday("ds")).alias("weekday"))
             .agg(F.avg("new").alias("mean")))
    return pivot_values(means, ["country"], "weekday", "mean", WEEKDAYS)


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Each country's mean new cases by weekday, to see where offices report less on weekends."""
    return weekday_means(country_totals(observations(spark, root)))


def guessed_types(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and compare its column types with those that a reader would guess."""
    guessed = {f.name: f.dataType.simpleString() for f in inferred_csv_scan(df.sparkSession, csv_sink(df, path)).schema}
    types = [(f.name, f.dataType.simpleString(), guessed.get(f.name)) for f in df.schema]
    return df.sparkSession.createDataFrame(types, "column string, declared string, guessed string")


def csv_export_types(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the country totals as published in CSV, with their types and what a reader that guesses will take them for."""
    return guessed_types(country_totals(observations(spark, root)), new_table_path(spark, "country_totals_csv"))


WEEKDAY_PATTERN_SQL = with_totals(""",
new_cases AS (
  SELECT country, isodow(ds) AS d, confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY ds) AS n FROM country_totals
)
SELECT country, avg(n) FILTER (d = 1) AS mon, avg(n) FILTER (d = 2) AS tue, avg(n) FILTER (d = 3) AS wed, avg(n) FILTER (d = 4) AS thu,
       avg(n) FILTER (d = 5) AS fri, avg(n) FILTER (d = 6) AS sat, avg(n) FILTER (d = 7) AS sun
FROM new_cases WHERE n IS NOT NULL GROUP BY country""")
