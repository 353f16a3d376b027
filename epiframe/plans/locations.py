"""Reported coordinates checked against the county outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spatial import locate
from .boundaries import KEEP, _GEOMETRY_CTE, geometry
from .rollups import observations
from .sql_common import OBSERVATIONS_CTE


def located(obs: DataFrame, geom: DataFrame) -> DataFrame:
    """Each reported coordinate with every boundary document that contains it, or none.

    Reports are counted per coordinate before the join, so a place that reports
    every day is located once.
    """
    points = obs.where("lat is not null and lon is not null").groupBy("lat", "lon").agg(F.count("*").alias("reports"))
    parts = geom.select(*KEEP, F.explode("parts").alias("polygon"))
    return locate(points, parts, list(KEEP))


def reported_points_in_counties(spark: SparkSession, root: str) -> DataFrame:
    """The county outlines that contain each reported coordinate, to check locations against the map."""
    return located(observations(spark, root), geometry(spark, root))


REPORTED_POINTS_IN_COUNTIES_SQL = "WITH " + OBSERVATIONS_CTE + "," + _GEOMETRY_CTE + """,
points AS (SELECT lat, lon, count(*) AS reports FROM obs WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon),
edges AS (
  SELECT doc_id, state, county, part, ring, lon AS x1, lat AS y1,
         COALESCE(lead(lon) OVER w, first_value(lon) OVER w) AS x2, COALESCE(lead(lat) OVER w, first_value(lat) OVER w) AS y2
  FROM vertices WINDOW w AS (PARTITION BY doc_id, part, ring ORDER BY vertex)
),
in_ring AS (
  SELECT lat, lon, doc_id, state, county, part, ring
  FROM points JOIN edges ON (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
),
inside AS (
  SELECT DISTINCT lat, lon, doc_id, state, county
  FROM (SELECT lat, lon, doc_id, state, county, part, min(ring) AS first, count(*) AS rings FROM in_ring GROUP BY ALL)
  WHERE first = 0 AND rings = 1
)
SELECT lat, lon, reports, doc_id, state, county FROM points LEFT JOIN inside USING (lat, lon)"""
