"""Stacking, unpivoting and pivoting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates and filling absent columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                    name: str = "metric", value: str = "value") -> DataFrame:
    """One ``(metric, value)`` row per id row and metric; null values are kept."""
    return df.unpivot(list(ids), list(metrics), name, value)


def pivot_values(df: DataFrame, ids: Sequence[str], name: str, value: str, names: Sequence[str]) -> DataFrame:
    """Spread tagged values into one column per name, one row per id."""
    return df.groupBy(*ids).pivot(name, list(names)).agg(F.first(value))
