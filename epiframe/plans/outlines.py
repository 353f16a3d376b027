"""County outlines with fewer vertices, within a fixed error."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spatial import along_axis
from ..sources.geojson import rings
from .boundaries import KEEP, geometry

#: Fewest vertices of a ring that still encloses an area.
LEAST_VERTICES = 4


def needed_vertices(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Numbers of the vertices to keep, so that all others lie within ``tolerance`` of the line between their neighbours.

    Starting from the two ends of the line, the vertex farthest from the
    segment between two kept ones is kept if it is farther than ``tolerance``,
    and both halves are treated alike.  A ring with a missing coordinate, or one
    that would keep fewer than four vertices, stays whole.
    """
    n = len(points)
    kept = np.zeros(n, dtype=bool)
    kept[[0, -1]] = True
    open_parts = [(0, n - 1)]
    while open_parts:
        first, last = open_parts.pop()
        if last - first < 2:
            continue
        start, along = points[first], points[last] - points[first]
        away = points[first + 1:last] - start
        share = np.clip(away @ along / max(along @ along, 1e-300), 0, 1)
        distance = np.hypot(*(away - share[:, None] * along).T)
        far = int(np.argmax(distance))
        if distance[far] > tolerance:
            middle = first + 1 + far
            kept[middle] = True
            open_parts += [(first, middle), (middle, last)]
    return np.flatnonzero(kept) if kept.sum() >= LEAST_VERTICES and np.isfinite(points).all() else np.arange(n)


def _needed(tolerance: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for lons, lats in zip(batch.column("lons"), batch.column("lats"), strict=True):
                points = np.column_stack([c.values.to_numpy(zero_copy_only=False).astype(float) for c in (lons, lats)])
                kept.append(needed_vertices(points, tolerance))
            yield batch.append_column("kept", pa.array(kept, pa.list_(pa.int32())))
    return run


def simplified(ring_rows: DataFrame, tolerance: float) -> DataFrame:
    """The needed vertices of ``geojson.rings`` rows, unchanged and with their original numbers; nothing is shuffled."""
    keys = [c for c in ring_rows.columns if c != "positions"]
    lines = ring_rows.where(F.size("positions") > 0).select(
        *keys, along_axis(F.col("positions"), 0).alias("lons"), along_axis(F.col("positions"), 1).alias("lats"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema) + ", kept array<int>"
    return (lines.mapInArrow(_needed(tolerance), schema).withColumn("vertex", F.explode("kept"))
            .select(*keys, "vertex", F.get("lons", F.col("vertex")).alias("lon"), F.get("lats", F.col("vertex")).alias("lat")))


def simplified_outlines(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Outline vertices that an animated map needs, no dropped one farther than ``tolerance`` degrees from what is drawn."""
    return simplified(rings(geometry(spark, root)).select(*KEEP, "part", "ring", "positions"), tolerance)
