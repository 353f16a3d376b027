"""Sorting and top-k with a total order (ties broken explicitly, nulls last)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_descending(df: DataFrame, col: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(col), *[F.asc_nulls_last(c) for c in tie_breakers])


def top_rows(df: DataFrame, col: str, tie_breakers: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``col`` descending, then the tie-breakers ascending.

    Planned as TakeOrderedAndProject: each partition keeps its own top ``n``
    and only those reach the final merge.
    """
    return sort_descending(df, col, tie_breakers).limit(n)


def top_entities(df: DataFrame, key: str, col: str = "confirmed", n: int = 10,
                 peak: str = "peak", rank: str = "rank") -> DataFrame:
    """The ``n`` keys with the largest peak of ``col``, each once, ranked from 1."""
    peaks = df.groupBy(key).agg(F.max(col).alias(peak))
    top = top_rows(peaks, peak, [key], n)
    w = Window.orderBy(F.desc_nulls_last(peak), F.asc_nulls_last(key))
    # ``top`` holds at most n rows, so a global window over it is cheap.
    return top.withColumn(rank, F.row_number().over(w).cast("bigint"))
