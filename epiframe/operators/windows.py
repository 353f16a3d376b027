"""Per-series window steps.

These run after a rollup to one row per place and day, so a window partition
holds one place's series: at most one row per calendar day of reporting,
however many raw rows the place had (or, partitioned by day, one row per
place).  Extremes per group are a window aggregate compared with each row:
one shuffle of the rollup, no join back to itself, and window buffers spill
to disk if a group is unexpectedly large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def extreme_rows(df: DataFrame, key: str | Sequence[str], col: str, fn=F.max) -> DataFrame:
    """Rows whose ``col`` equals the group's extreme; ties stay, nulls never qualify."""
    best = fn(col).over(Window.partitionBy(*_keys(key)))
    return df.withColumn("_best", best).where(F.col(col) == F.col("_best")).drop("_best")


def peak_rows(df: DataFrame, key: str | Sequence[str], col: str = "confirmed") -> DataFrame:
    """Each group's rows at its maximum."""
    return extreme_rows(df, key, col, F.max)


def period_leaders(df: DataFrame, time: str = "ds", col: str = "confirmed") -> DataFrame:
    """The leading row or rows of each period."""
    return extreme_rows(df, time, col, F.max)


def series_ordinal(df: DataFrame, key: str | Sequence[str], order: str = "ds", name: str = "rn") -> DataFrame:
    """Number each series' rows 1, 2, ... in ``order`` (a row count, not a day count)."""
    w = Window.partitionBy(*_keys(key)).orderBy(F.asc_nulls_last(order))
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def latest_rows(df: DataFrame, key: str | Sequence[str], order: str = "ds") -> DataFrame:
    """Each group's rows at its greatest ``order``."""
    return extreme_rows(df, key, order, F.max)
