"""County outlines from GeoJSON documents, and the map tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregate import count_periods
from ..operators.chart_data import period_index, project_mercator, rescale_measure
from ..operators.joins import attach_geometry, missing_keys
from ..session import new_table_path
from ..sources import geojson as G
from ..sources.tables import read_table
from .counties import STATE, county_rates, georgia_county_scope

KEEP = ("doc_id", "state", "county")


def geometry(spark: SparkSession, root: str) -> DataFrame:
    return G.parsed_geometry(read_table(spark, root, "boundary_docs"))


def county_boundary_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Ordered outline vertices of each document's first feature, with part, ring and vertex indexes."""
    return G.vertices(geometry(spark, root))


def sign_paired_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Vertices paired by coordinate sign, as the original boundary reading did."""
    return G.sign_pairs(geometry(spark, root))


def validate_documents(geom: DataFrame) -> DataFrame:
    """Whether each document yields an outline, why not, and how large it is."""
    v = F.col("v")
    features = F.try_variant_get(v, "$.features", "array<variant>")
    first_geom = F.try_variant_get(v, "$.features[0].geometry", "variant")
    n_features = F.when(v.isNotNull(), F.coalesce(F.size(features), F.lit(0)))
    status = (F.when(v.isNull(), F.lit("malformed"))
              .when((n_features == 0) | first_geom.isNull() | F.is_variant_null(first_geom), F.lit("no_features"))
              .when(~F.coalesce(F.col("geometry_type").isin("Polygon", "MultiPolygon"), F.lit(False)), F.lit("not_polygon"))
              .otherwise(F.lit("ok")))
    flat = F.flatten(F.coalesce(F.col("parts"), F.array().cast("array<array<array<array<double>>>>")))
    ok = status == "ok"
    n_rings = F.size(flat)
    n_vertices = F.aggregate(flat, F.lit(0), lambda a, r: a + F.size(r))
    open_rings = F.aggregate(flat, F.lit(0), lambda a, r: a + F.when(
        F.get(r, 0) != F.get(r, F.size(r) - 1), 1).otherwise(0))
    return geom.select(
        *KEEP, status.alias("status"), F.col("geometry_type"),
        n_features.cast("int").alias("features"),
        F.when(ok, n_rings).otherwise(0).cast("int").alias("rings"),
        F.when(ok, n_vertices).otherwise(0).cast("int").alias("vertices"),
        F.when(ok, open_rings).otherwise(0).cast("int").alias("open_rings"),
        "geojson")


def boundary_doc_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check every boundary document; quarantine those that give no usable outline."""
    checked = validate_documents(geometry(spark, root))
    path = new_table_path(spark, "boundary_quarantine")
    checked.where(F.col("status") != "ok").select(*KEEP, "status", "geojson").write.parquet(path)
    # Documents are compared by their hashes, so no text is shuffled.
    same = Window.partitionBy("state", "county", "content")
    return (checked.withColumn("content", F.sha2("geojson", 256)).drop("geojson")
            .withColumn("repeated", F.count("*").over(same) > 1).drop("content"))


def county_outlines(spark: SparkSession, root: str) -> DataFrame:
    """One ordered point list per document, part and ring, ready to draw."""
    r = G.rings(geometry(spark, root))
    points = F.transform("positions", lambda p: F.struct(F.get(p, 0).alias("lon"), F.get(p, 1).alias("lat")))
    out = r.withColumn("points", points).withColumn("n_points", F.size("points"))
    closed = F.get(F.col("points"), 0) == F.get(F.col("points"), F.col("n_points") - 1)
    return out.select(*KEEP, "part", "ring", "points", "n_points", F.coalesce(closed, F.lit(False)).alias("closed"))


def state_vertices(spark: SparkSession, root: str, state: str = STATE) -> DataFrame:
    """Vertices of one state's documents (the state filter reaches the scan)."""
    docs = read_table(spark, root, "boundary_docs").where(F.col("state") == state)
    return G.vertices(G.parsed_geometry(docs))


def missing_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Scoped counties with cases but no outline vertices, which drop out of the map."""
    return missing_keys(georgia_county_scope(spark, root), state_vertices(spark, root), "county")


def rate_map_of(spark: SparkSession, root: str) -> DataFrame:
    rates = county_rates(spark, root)
    verts = state_vertices(spark, root).drop("state")
    joined = attach_geometry(rates, verts, "county")
    return joined.select("date", "county", "cases", "deaths", "pop", "cases_per_thousand",
                         "doc_id", "part", "ring", "vertex", "lon", "lat")


def county_rate_map(spark: SparkSession, root: str) -> DataFrame:
    """The map table: each scoped county-day's rate on every vertex of its outline; published."""
    path = new_table_path(spark, "county_rate_map")
    rate_map_of(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def mapped_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate rows of counties that have an outline: the map's rows before the vertex fan-out.

    Distinct dates, counties and rates of the map are those of this table, so
    the scale and frame numbering never materialise days x vertices.
    """
    counties = state_vertices(spark, root).select("county").distinct()
    return county_rates(spark, root).join(counties, "county", "left_semi")


def projected_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Boundary vertices projected with Mercator on a unit sphere."""
    return project_mercator(county_boundary_vertices(spark, root)).select(
        "doc_id", "part", "ring", "vertex", "x", "y")


def rate_color_scale(spark: SparkSession, root: str) -> DataFrame:
    """The map's cases per thousand rescaled to 0..1 over all counties and days."""
    distinct = mapped_rates(spark, root).select("date", "county", "cases_per_thousand").distinct()
    return rescale_measure(distinct, "cases_per_thousand", "scaled")


def map_frame_index(spark: SparkSession, root: str) -> DataFrame:
    """The map's daily snapshots numbered in date order."""
    return period_index(mapped_rates(spark, root), "date", "frame")


def map_frame_count(spark: SparkSession, root: str) -> DataFrame:
    """The map's distinct days and the animation frames they need."""
    return count_periods(mapped_rates(spark, root), "date")


def county_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's extent in longitude and latitude."""
    pos = F.flatten(F.flatten(F.col("parts")))
    lons = F.transform(pos, lambda p: F.get(p, 0))
    lats = F.transform(pos, lambda p: F.get(p, 1))
    geom = geometry(spark, root).where(F.size(pos) > 0)
    return geom.select(*KEEP, F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
                       F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"))


def county_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Planar area (holes subtracted) and area-weighted centroid of each document's outline."""
    r = G.rings(geometry(spark, root)).where(F.size("positions") > 0)
    st = G.ring_stats(F.col("positions"))
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    per_ring = r.select(*KEEP, sign.alias("sign"), st.alias("s"))
    # Weight = sign * |A|; weight * centroid = sign * sgn(A) * m / 6, no division by A.
    contrib = per_ring.select(
        *KEEP, (F.col("sign") * F.abs(F.col("s.area"))).alias("w"),
        (F.col("sign") * F.signum(F.col("s.area")) * F.col("s.mx") / 6).alias("wx"),
        (F.col("sign") * F.signum(F.col("s.area")) * F.col("s.my") / 6).alias("wy"))
    agg = contrib.groupBy(*KEEP).agg(F.sum("w").alias("area"), F.sum("wx").alias("wx"), F.sum("wy").alias("wy"))
    nz = F.when(F.col("area") != 0, F.col("area"))
    return agg.select(*KEEP, "area", F.try_divide(F.col("wx"), nz).alias("cen_lon"),
                      F.try_divide(F.col("wy"), nz).alias("cen_lat"))


# Parsed documents, rings and vertices, for the reference SQL.
_GEOMETRY_CTE = """
docs AS (
  SELECT doc_id, state, county, geojson, json_valid(geojson) AS valid FROM boundary_docs
),
typed AS (
  SELECT *, CASE WHEN valid THEN geojson ->> '$.features[0].geometry.type' END AS gtype FROM docs
),
parts_of AS (
  SELECT doc_id, state, county, gtype,
         CASE WHEN gtype = 'Polygon' THEN [json_transform(geojson -> '$.features[0].geometry.coordinates', '[[["DOUBLE"]]]')]
              WHEN gtype = 'MultiPolygon' THEN json_transform(geojson -> '$.features[0].geometry.coordinates', '[[[["DOUBLE"]]]]')
         END AS parts
  FROM typed WHERE valid
),
polys AS (
  SELECT doc_id, state, county, unnest(parts) AS polygon, generate_subscripts(parts, 1) - 1 AS part
  FROM parts_of WHERE parts IS NOT NULL
),
ring_rows AS (
  SELECT doc_id, state, county, part, unnest(polygon) AS positions, generate_subscripts(polygon, 1) - 1 AS ring FROM polys
),
vertex_rows AS (
  SELECT doc_id, state, county, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
         CAST(generate_subscripts(positions, 1) - 1 AS INTEGER) AS vertex, unnest(positions) AS pos
  FROM ring_rows
),
vertices AS (
  SELECT doc_id, state, county, part, ring, vertex, pos[1] AS lon, pos[2] AS lat FROM vertex_rows
)"""


def _geo(body: str) -> str:
    return "WITH " + _GEOMETRY_CTE.strip() + "\n" + body


COUNTY_BOUNDARY_VERTICES_SQL = _geo("SELECT * FROM vertices")
PROJECTED_VERTICES_SQL = _geo("""
SELECT doc_id, part, ring, vertex, radians(lon) AS x,
       CASE WHEN abs(lat) < 90 THEN ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM vertices""")
COUNTY_BOUNDING_BOXES_SQL = _geo("""
SELECT doc_id, state, county, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM vertices GROUP BY doc_id, state, county""")
COUNTY_OUTLINES_SQL = _geo("""
SELECT doc_id, state, county, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       list_transform(positions, lambda p: {'lon': p[1], 'lat': p[2]}) AS points,
       CAST(len(positions) AS INTEGER) AS n_points,
       COALESCE(positions[1] = positions[len(positions)], FALSE) AS closed
FROM ring_rows""")
COUNTY_CENTROIDS_SQL = _geo(""",
edges AS (
  SELECT doc_id, state, county, part, ring, lon, lat,
         COALESCE(lead(lon) OVER w, first_value(lon) OVER w) AS lon2,
         COALESCE(lead(lat) OVER w, first_value(lat) OVER w) AS lat2
  FROM vertices WINDOW w AS (PARTITION BY doc_id, part, ring ORDER BY vertex)
),
ring_sums AS (
  SELECT doc_id, state, county, part, ring,
         SUM(lon * lat2 - lon2 * lat) / 2 AS a,
         SUM((lon + lon2) * (lon * lat2 - lon2 * lat)) AS mx,
         SUM((lat + lat2) * (lon * lat2 - lon2 * lat)) AS my
  FROM edges GROUP BY doc_id, state, county, part, ring
),
weighted AS (
  SELECT doc_id, state, county, CASE WHEN ring = 0 THEN 1.0 ELSE -1.0 END AS s, a, mx, my FROM ring_sums
)
SELECT doc_id, state, county, SUM(s * abs(a)) AS area,
       CASE WHEN SUM(s * abs(a)) <> 0 THEN SUM(s * sign(a) * mx / 6) / SUM(s * abs(a)) END AS cen_lon,
       CASE WHEN SUM(s * abs(a)) <> 0 THEN SUM(s * sign(a) * my / 6) / SUM(s * abs(a)) END AS cen_lat
FROM weighted GROUP BY doc_id, state, county""")
SIGN_PAIRED_VERTICES_SQL = _geo(""",
numbers AS (
  SELECT doc_id, state, county,
         list_transform(regexp_extract_all(CAST(geojson -> '$.features[0].geometry.coordinates' AS VARCHAR),
                        '-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?', 0), lambda s: CAST(s AS DOUBLE)) AS x
  FROM docs WHERE valid
),
idx AS (SELECT doc_id, state, county, x, unnest(range(2, len(x) + 1)) AS i FROM numbers)
SELECT doc_id, state, county, CAST(i AS INTEGER) AS seq, x[i - 1] AS lon, x[i] AS lat
FROM idx WHERE x[i - 1] < 0 AND x[i] >= 0""")
BOUNDARY_DOC_VALIDATION_SQL = _geo(""",
checked AS (
  SELECT t.doc_id, t.state, t.county, t.valid, t.gtype,
         CASE WHEN t.valid THEN COALESCE(json_array_length(t.geojson, '$.features'), 0) END AS features,
         CASE WHEN t.valid THEN t.geojson -> '$.features[0].geometry' END AS g,
         p.parts,
         COUNT(*) OVER (PARTITION BY t.state, t.county, t.geojson) > 1 AS repeated
  FROM typed t LEFT JOIN parts_of p ON p.doc_id = t.doc_id
),
status AS (
  SELECT *, CASE WHEN NOT valid THEN 'malformed'
                 WHEN features = 0 OR g IS NULL OR CAST(g AS VARCHAR) = 'null' THEN 'no_features'
                 WHEN gtype IS NULL OR gtype NOT IN ('Polygon', 'MultiPolygon') THEN 'not_polygon'
                 ELSE 'ok' END AS status,
         flatten(COALESCE(parts, [])) AS flat
  FROM checked
)
SELECT doc_id, state, county, status, gtype AS geometry_type, CAST(features AS INTEGER) AS features,
       CAST(CASE WHEN status = 'ok' THEN len(flat) ELSE 0 END AS INTEGER) AS rings,
       CAST(CASE WHEN status = 'ok' THEN COALESCE(list_sum(list_transform(flat, lambda r: len(r))), 0) ELSE 0 END AS INTEGER) AS vertices,
       CAST(CASE WHEN status = 'ok' THEN COALESCE(list_sum(list_transform(flat, lambda r: CASE WHEN r[1] <> r[len(r)] THEN 1 ELSE 0 END)), 0) ELSE 0 END AS INTEGER) AS open_rings,
       repeated
FROM status""")


def _map_sql(body: str) -> str:
    from .counties import _SCOPE, _population_sql
    return _population_sql() + "," + _SCOPE + "," + _GEOMETRY_CTE + """,
georgia_vertices AS (SELECT * FROM vertices WHERE state = 'Georgia'),
rate_map AS (
  SELECT r.date, r.county, r.cases, r.deaths, r.pop, r.cases_per_thousand, v.doc_id, v.part, v.ring, v.vertex, v.lon, v.lat
  FROM rates r JOIN georgia_vertices v ON r.county = v.county
)
""" + body


COUNTY_RATE_MAP_SQL = _map_sql("SELECT * FROM rate_map")
MISSING_BOUNDARIES_SQL = _map_sql(
    "SELECT DISTINCT county FROM scope WHERE county NOT IN (SELECT county FROM georgia_vertices WHERE county IS NOT NULL)")
MAP_FRAME_INDEX_SQL = _map_sql(
    "SELECT date, row_number() OVER (ORDER BY date) AS frame FROM (SELECT DISTINCT date FROM rate_map)")
MAP_FRAME_COUNT_SQL = _map_sql(
    "SELECT COUNT(DISTINCT date) AS dates, 2 * COUNT(DISTINCT date) AS frames FROM rate_map")
RATE_COLOR_SCALE_SQL = _map_sql("""
SELECT date, county, cases_per_thousand,
       CASE WHEN cases_per_thousand IS NULL THEN NULL WHEN hi = lo THEN 0.5
            ELSE (cases_per_thousand - lo) / (hi - lo) END AS scaled
FROM (SELECT DISTINCT date, county, cases_per_thousand FROM rate_map),
     (SELECT min(cases_per_thousand) AS lo, max(cases_per_thousand) AS hi FROM rate_map)""")
