"""Tables that charts and maps draw from; nothing here renders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import mercator_x, mercator_y


def pack_series(df: DataFrame, key: str | Sequence[str], x: str, y: str, name: str = "points") -> DataFrame:
    """One ordered list of ``(x, y)`` points per series.

    A series is one place's aligned daily values, so a list holds at most one
    point per reporting day.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(x, y))).alias(name))


def stack_bands(df: DataFrame, keys: Sequence[str], metric: str = "metric", value: str = "value") -> DataFrame:
    """Lower and upper bound of each metric's band, stacking metrics in name order."""
    w = (Window.partitionBy(*keys).orderBy(metric)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upper = F.sum(value).over(w)
    return (df.withColumn("upper", upper)
            .withColumn("lower", F.col("upper") - F.col(value))
            .select(*keys, metric, value, "lower", "upper"))


def project_mercator(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add Mercator ``x`` and ``y`` on a unit sphere centred at longitude 0."""
    return df.withColumn("x", mercator_x(lon)).withColumn("y", mercator_y(lat))


def rescale_measure(df: DataFrame, col: str, name: str = "scaled") -> DataFrame:
    """Map ``col`` onto 0..1 over the whole frame; a constant range gives 0.5.

    Minimum and maximum come from one scalar subquery, so the rescale itself
    needs no join.
    """
    bounds = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    scaled = F.when(F.col(col).isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.5)) \
        .otherwise((F.col(col) - lo) / (hi - lo))
    return df.withColumn(name, scaled)


def period_index(df: DataFrame, time: str = "date", name: str = "frame") -> DataFrame:
    """Number the distinct periods 1, 2, ... in ascending order.

    Only the distinct periods (one row per day) pass through the single
    ordered window, never the fact rows.
    """
    periods = df.select(time).distinct()
    w = Window.orderBy(time)
    return periods.withColumn(name, F.row_number().over(w).cast("bigint"))
