"""Which outlines contain a point, by a join on grid cells.

Every polygon is entered into the few grid cells that its bounding box
touches, in a grid as coarse as the polygon is large.  A point looks up its
cell in each grid, so it meets only polygons near it.  With its entry in a cell
a polygon keeps just the edges that a ray from a point of this cell can cross.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cell widths in degrees; wider polygons are entered in the one cell of an endless grid.
GRIDS = tuple(4.0 ** k for k in range(-3, 5))


def _cell(value: Column, width: Column) -> Column:
    """Number of the cell that holds ``value``; the endless grid has cell 0 only."""
    return F.when(width > 0, F.floor(value / width)).otherwise(0)


def along_axis(ring: Column, axis: int) -> Column:
    """The first (0) or second (1) number of every position of a ring."""
    return F.transform(ring, lambda position: F.get(position, F.lit(axis)))


def _edges(ring: Column) -> Column:
    """Edges ``x1, y1, x2, y2`` of a ring of positions; the last one leads back to the first position."""
    n = F.size(ring)

    def edge(start: Column, i: Column) -> Column:
        end = F.get(ring, (i + 1) % n)
        return F.struct(F.get(start, 0).alias("x1"), F.get(start, 1).alias("y1"), F.get(end, 0).alias("x2"), F.get(end, 1).alias("y2"))
    return F.transform(ring, edge)


def _crossings(edges: Column, x: Column, y: Column) -> Column:
    """How many edges a ray from ``x, y`` towards greater x crosses."""
    return F.size(F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y))
                           & (x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / F.nullif(e["y2"] - e["y1"], F.lit(0.0)))))


def polygon_cells(polygons: DataFrame, keys: list[str], rings: str = "polygon") -> DataFrame:
    """``keys, width, cx, cy, edges`` for every grid cell that a polygon's outer ring may reach.

    ``edges`` has one list per ring.  Positions without both numbers are left
    out of their ring.
    """
    known = F.filter(F.col(rings), lambda ring: ring.isNotNull())
    clean = F.transform(known, lambda ring: F.filter(ring, lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()))
    outer = F.get("rings", 0)
    boxed = (polygons.select(*keys, clean.alias("rings")).where(F.size(outer) > 0)
             .select(*keys, F.transform("rings", _edges).alias("rings"),
                     *[fn(along_axis(outer, axis)).alias(f"{name}{axis}")
                       for axis in (0, 1) for name, fn in (("lo", F.array_min), ("hi", F.array_max))]))
    extent = F.greatest(F.col("hi0") - F.col("lo0"), F.col("hi1") - F.col("lo1"))
    width = F.coalesce(*[F.when(extent <= 4 * g, g) for g in GRIDS], F.lit(0.0))
    cells = (boxed.withColumn("width", width)
             .withColumn("cx", F.explode(F.sequence(_cell(F.col("lo0"), F.col("width")), _cell(F.col("hi0"), F.col("width")))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.col("lo1"), F.col("width")), _cell(F.col("hi1"), F.col("width"))))))
    left, low, high = F.col("cx") * F.col("width"), F.col("cy") * F.col("width"), (F.col("cy") + 1) * F.col("width")
    reached = F.transform("rings", lambda ring: F.filter(ring, lambda e: (F.col("width") == 0) | (
        (F.greatest(e["x1"], e["x2"]) >= left) & (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high))))
    return cells.select(*keys, "width", "cx", "cy", reached.alias("edges"))


def locate(points: DataFrame, polygons: DataFrame, keys: list[str], x: str = "lon", y: str = "lat", rings: str = "polygon") -> DataFrame:
    """``points`` with the ``keys`` of every polygon that contains them: a row for each, or one row of nulls.

    ``rings`` lists a polygon's rings of ``[x, y]`` positions: the outline, and
    then its holes.  A point is inside a ring if a ray from it crosses the ring
    an odd number of times.  Several polygons may share their keys, as the parts
    of one shape do; they give one row.  Rows of ``points`` must differ.
    """
    # Besides its cells, every point has one row that meets no polygon and stays if no other does.
    nowhere = F.col("width") < 0
    looked_up = (points.withColumn("width", F.explode(F.array(*map(F.lit, (-1.0, 0.0, *GRIDS)))))
                 .withColumn("cx", _cell(F.col(x), F.col("width"))).withColumn("cy", _cell(F.col(y), F.col("width"))))
    met = looked_up.join(polygon_cells(polygons, keys, rings), ["width", "cx", "cy"], "left")
    odd = F.transform("edges", lambda edges: _crossings(edges, F.col(x), F.col(y)) % 2 == 1)
    inside = F.coalesce(F.get(odd, 0) & ~F.exists(F.slice(odd, 2, F.size(odd)), lambda hole: hole), F.lit(False))
    found = met.select(*points.columns, *keys, inside.alias("inside"), nowhere.alias("nowhere")).where("inside or nowhere").distinct()
    anywhere = F.max("inside").over(Window.partitionBy(*points.columns))
    return found.withColumn("anywhere", anywhere).where("inside or not anywhere").select(*points.columns, *keys)
