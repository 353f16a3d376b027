"""One run that rebuilds the canonical table and all chart and map tables, and publishes them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..releases import Releases
from ..session import staged
from .boundaries import COUNTY_RATE_MAP_SQL, rate_map_of
from .rollups import OBSERVATIONS_SQL, country_rollup, observations, publish_canonical, us_place_totals
from .trajectories import (
    CASE_COMPOSITION_SQL, COUNTRY_TRAJECTORIES_SQL, STATE_TRAJECTORIES_SQL, aligned_states_of, aligned_top_of, composition_of,
)

RELEASE = "chart_tables"


def publish_chart_tables(spark: SparkSession, root: str) -> DataFrame:
    """Release the canonical table and the chart and map tables at once; returns the size of each published table.

    The charts are computed from the canonical table of the same release.
    ``releases.Releases(spark, RELEASE)`` reads what was published.
    """
    with Releases(spark, RELEASE).new() as folder:
        obs = publish_canonical(observations(spark, root), f"{folder}/ingest_daily_reports")
        with staged(country_rollup(obs), "country_rollup") as rollup:
            aligned_top_of(rollup).write.parquet(f"{folder}/country_trajectories")
            composition_of(rollup).write.parquet(f"{folder}/case_composition")
        with staged(us_place_totals(obs), "us_place_totals") as us:
            aligned_states_of(us).write.parquet(f"{folder}/state_trajectories")
        rate_map_of(spark, root).write.parquet(f"{folder}/county_rate_map")
    tables = ("ingest_daily_reports", "country_trajectories", "state_trajectories", "case_composition", "county_rate_map")
    counts = [spark.read.parquet(f"{folder}/{t}").agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, counts)


def _counted(table: str, sql: str) -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS rows FROM ({sql}) AS {table}"


PUBLISH_CHART_TABLES_SQL = "\nUNION ALL ".join([
    _counted("ingest_daily_reports", OBSERVATIONS_SQL), _counted("country_trajectories", COUNTRY_TRAJECTORIES_SQL),
    _counted("state_trajectories", STATE_TRAJECTORIES_SQL), _counted("case_composition", CASE_COMPOSITION_SQL),
    _counted("county_rate_map", COUNTY_RATE_MAP_SQL)])
