"""County outlines from GeoJSON documents held in a column.

Each document is parsed once with ``try_parse_json`` (a malformed document
gives null instead of failing the job) and the first feature's geometry is
read as typed arrays with ``try_variant_get``.  A Polygon becomes a
MultiPolygon of one part, so every outline is ``parts -> rings ->
positions``.  Vertices are produced with nested ``posexplode`` calls, which
keep document order and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import axis_by_sign

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def parsed_geometry(docs: DataFrame, json_col: str = "geojson", keep: tuple[str, ...] = ("doc_id", "state", "county")) -> DataFrame:
    """Add the parsed document ``v``, the first geometry's ``geometry_type`` and its ``parts``."""
    v = F.try_parse_json(F.col(json_col))
    parsed = docs.select(*keep, json_col, v.alias("v"))
    gtype = _get(F.col("v"), "$.features[0].geometry.type", "string")
    coords = "$.features[0].geometry.coordinates"
    parts = (F.when(gtype == "Polygon", F.array(_get(F.col("v"), coords, POLYGON)))
             .when(gtype == "MultiPolygon", _get(F.col("v"), coords, MULTIPOLYGON)))
    return parsed.withColumn("geometry_type", gtype).withColumn("parts", parts)


def rings(geom: DataFrame, keep: tuple[str, ...] = ("doc_id", "state", "county")) -> DataFrame:
    """One row per part and ring with its positions."""
    parts = geom.select(*keep, F.posexplode("parts").alias("part", "polygon"))
    return parts.select(*keep, F.col("part").cast("int"),
                        F.posexplode("polygon").alias("ring", "positions")).withColumn("ring", F.col("ring").cast("int"))


def vertices(geom: DataFrame, keep: tuple[str, ...] = ("doc_id", "state", "county")) -> DataFrame:
    """One row per position: ``part``, ``ring``, ``vertex`` (closing position included), ``lon``, ``lat``."""
    r = rings(geom, keep)
    pos = r.select(*keep, "part", "ring", F.posexplode("positions").alias("vertex", "p"))
    return pos.select(*keep, "part", "ring", F.col("vertex").cast("int"),
                      F.get(F.col("p"), 0).alias("lon"), F.get(F.col("p"), 1).alias("lat"))


def flat_coordinates(geom: DataFrame) -> Column:
    """Every number of the first feature's coordinates in document order, nesting ignored."""
    text = F.to_json(_get(F.col("v"), "$.features[0].geometry.coordinates", "variant"))
    nums = F.regexp_extract_all(text, F.lit(NUMBER), 0)
    return F.transform(nums, lambda s: s.cast("double"))


def sign_pairs(geom: DataFrame, keep: tuple[str, ...] = ("doc_id", "state", "county")) -> DataFrame:
    """Pair coordinates by sign as the original reading did.

    Numbers below zero are read as longitudes and the rest as latitudes; a
    pair is emitted at position ``i`` where ``x(i-1) < 0 <= x(i)``.  This is
    right only where every longitude is negative and every latitude is not.
    """
    x = flat_coordinates(geom)
    valid = geom.where(F.col("v").isNotNull()).select(*keep, x.alias("x"))
    seqs = F.sequence(F.lit(2), F.greatest(F.size("x"), F.lit(1)))
    pairs = F.filter(
        F.transform(seqs, lambda i: F.struct(i.alias("seq"), F.get(F.col("x"), i - 2).alias("lon"),
                                             F.get(F.col("x"), i - 1).alias("lat"))),
        lambda s: s["lat"].isNotNull() & (axis_by_sign(s["lon"]) == "lon") & (axis_by_sign(s["lat"]) == "lat"))
    return valid.select(*keep, F.explode(pairs).alias("p")).select(
        *keep, F.col("p.seq").cast("int").alias("seq"), F.col("p.lon"), F.col("p.lat"))


def ring_stats(positions: Column) -> Column:
    """Signed shoelace area and the centroid numerators of one ring (wrapping last to first)."""
    n = F.size(positions)
    idx = F.sequence(F.lit(0), n - 1)

    def x(i):
        return F.get(F.get(positions, i), 0)

    def y(i):
        return F.get(F.get(positions, i), 1)

    terms = F.transform(idx, lambda i: F.struct(
        (x(i) * y((i + 1) % n) - x((i + 1) % n) * y(i)).alias("c"),
        (x(i) + x((i + 1) % n)).alias("sx"),
        (y(i) + y((i + 1) % n)).alias("sy")))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    acc = F.aggregate(terms, zero, lambda acc, t: F.struct(
        (acc["a"] + t["c"]).alias("a"), (acc["mx"] + t["sx"] * t["c"]).alias("mx"),
        (acc["my"] + t["sy"] * t["c"]).alias("my")))
    return F.when(n > 0, F.struct((acc["a"] / 2).alias("area"), acc["mx"].alias("mx"), acc["my"].alias("my")))
