"""Distinct reporting places over any span of days, from small daily sketches that are stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_table_path
from .rollups import observations

#: Base-2 logarithm of a sketch's buckets; 12 gives a standard error of about 1.6 %.
SKETCH_BITS = 12


def daily_place_sketches(obs: DataFrame) -> DataFrame:
    """``ds, places``: a HyperLogLog sketch of the places that reported on each day, a few kilobytes however many they are."""
    place = F.to_json(F.struct("country", "province"))
    return obs.where("ds is not null").groupBy("ds").agg(F.hll_sketch_agg(place, SKETCH_BITS).alias("places"))


def distinct_places(sketches: DataFrame, *span: str) -> DataFrame:
    """Estimated number of distinct places, and the days with reports, in each span that the columns ``span`` name."""
    return sketches.groupBy(*span).agg(F.count("*").alias("days"), F.hll_sketch_estimate(F.hll_union_agg("places")).alias("places"))


def monthly_reporting_places(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct places reported in each month, merged from stored daily sketches.

    The sketches are published, so that any other span can be counted later
    without reading the reports again.
    """
    path = new_table_path(spark, "daily_place_sketches")
    daily_place_sketches(observations(spark, root)).write.parquet(path)
    months = spark.read.parquet(path).withColumn("month", F.trunc("ds", "month"))
    return distinct_places(months, "month")
