"""Rollups of observations.

Every rollup is a ``groupBy`` with partial (map-side) aggregation, so a hot
key -- one country holding a third of all rows -- still sends at most one row
per map task to the reducer.  Grouping keys may be null; Spark groups nulls
together, which is the behaviour wanted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import active_cases

MEASURES = ("confirmed", "deaths", "recovered")


def sum_skip_null_expr(c: str) -> Column:
    """Sum ignoring missing values; 0 when every value is missing."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def sum_strict_expr(c: str) -> Column:
    """Sum that is missing as soon as one input is missing."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_skip_null(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("confirmed",)) -> DataFrame:
    return df.groupBy(*keys).agg(*[sum_skip_null_expr(c).alias(c) for c in cols])


def sum_strict(df: DataFrame, keys: Sequence[str], col: str = "confirmed") -> DataFrame:
    return df.groupBy(*keys).agg(sum_strict_expr(col).alias(col))


def case_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Confirmed, deaths and recovered summed (nulls skipped, all-null is 0), then active."""
    out = df.groupBy(*keys).agg(*[sum_skip_null_expr(c).alias(c) for c in MEASURES])
    return out.withColumn("active", active_cases("confirmed", "deaths", "recovered"))


def key_totals(df: DataFrame, key: str, col: str = "confirmed", name: str = "n") -> DataFrame:
    """Sum of a measure over all days per key, largest first (a label audit, not a case count)."""
    return (df.groupBy(key).agg(F.sum(col).alias(name))
            .orderBy(F.desc_nulls_last(name), F.asc_nulls_last(key)))


def first_crossing(df: DataFrame, key: str | Sequence[str], time: str = "ds", col: str = "confirmed",
                   threshold: float = 100.0, name: str = "first_ds") -> DataFrame:
    """Earliest ``time`` per key with ``col >= threshold``; keys that never cross are absent."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(F.col(col) >= threshold)
            .groupBy(*keys).agg(F.min(time).alias(name)))


def count_periods(df: DataFrame, time: str = "date") -> DataFrame:
    """Number of distinct periods, and the two animation frames each needs."""
    return (df.agg(F.count_distinct(time).alias("dates"))
            .withColumn("frames", F.col("dates") * 2))
