"""Steps over one place's daily series.

A series here is the rollup to one row per place and day, so a window
partition or a grouped-map group holds at most one row per reporting day,
however many raw rows the place had.  Where the built-in functions cannot
express a step (the pool-adjacent-violators fit, a non-linear curve fit),
``applyInPandas`` runs a small NumPy helper per series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(key: Sequence[str], order: str = "ds") -> Window:
    return Window.partitionBy(*key).orderBy(order)


def with_previous(df: DataFrame, key: Sequence[str], cols: Sequence[str], order: str = "ds") -> DataFrame:
    """Add ``prev_<col>`` for each column and ``prev_<order>`` from the previous row of the series."""
    w = _w(key, order)
    out = df.withColumn(f"prev_{order}", F.lag(order).over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def dips(df: DataFrame, key: Sequence[str], col: str = "confirmed", order: str = "ds") -> DataFrame:
    """Rows whose cumulative value fell below the previous row's."""
    prev = with_previous(df, key, [col], order)
    return (prev.where(F.col(col) < F.col(f"prev_{col}"))
            .select(*key, order, col, f"prev_{order}", f"prev_{col}",
                    (F.col(f"prev_{col}") - F.col(col)).alias("drop")))


def gaps(df: DataFrame, key: Sequence[str], order: str = "ds") -> DataFrame:
    """Runs of calendar days missing between consecutive rows of each series."""
    prev = with_previous(df, key, [], order)
    return (prev.where(F.datediff(order, f"prev_{order}") > 1)
            .select(*key, F.date_add(f"prev_{order}", 1).alias("gap_start"),
                    F.date_sub(order, 1).alias("gap_end"),
                    (F.datediff(order, f"prev_{order}") - 1).alias("days"),
                    F.col(f"prev_{order}"), F.col(order).alias("_next")))


def fill_forward(df: DataFrame, key: Sequence[str], cols: Sequence[str], order: str = "ds") -> DataFrame:
    """A row for every calendar day of each series' span, carrying values over gaps.

    Each row is expanded to the days before the next row, so no join with a
    calendar is needed.
    """
    nxt = F.lead(order).over(_w(key, order))
    expanded = df.withColumn("_next", nxt).withColumn(
        "_day", F.explode(F.sequence(F.col(order), F.coalesce(F.date_sub("_next", 1), F.col(order)))))
    return expanded.select(*key, F.col("_day").alias(order), *cols, (F.col("_day") != F.col(order)).alias("filled"))


def new_counts(df: DataFrame, key: Sequence[str], cols: Sequence[str], order: str = "ds") -> DataFrame:
    """Differences from the previous row; the first row keeps its own value."""
    w = _w(key, order)
    out = df
    for c in cols:
        out = out.withColumn(f"new_{c}", F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(0.0)))
    return out


def trailing_mean(df: DataFrame, key: Sequence[str], col: str, days: int = 7, order: str = "ds",
                  name: str = "avg7", count_name: str = "rows7") -> DataFrame:
    """Mean of ``col`` over rows dated within the last ``days`` calendar days, and how many."""
    w = Window.partitionBy(*key).orderBy(F.unix_date(order)).rangeBetween(-(days - 1), 0)
    return df.withColumn(name, F.avg(col).over(w)).withColumn(count_name, F.count(col).over(w))


def days_since_fraction(df: DataFrame, key: Sequence[str], col: str = "confirmed", fraction: float = 0.5,
                        order: str = "ds", name: str = "doubling_days") -> Column:
    """Days back to the latest earlier row whose value is at most ``fraction`` of this row's.

    The earlier rows of a series are gathered with a running window; a series
    has at most one row per day, so the list stays bounded.
    """
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.struct(F.col(order).alias("d"), F.col(col).alias("v"))).over(w)
    limit = F.col(col) * fraction
    latest = F.array_max(F.transform(F.filter(earlier, lambda p: p["v"] <= limit), lambda p: p["d"]))
    return df.withColumn(name, F.datediff(F.col(order), latest))


def pava(y: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit with equal weights (pool adjacent violators)."""
    # Sums of whole counts are exact; each pool is divided once, at the end.
    sums: list[float] = []
    sizes: list[int] = []
    for v in y.astype(float):
        sums.append(v)
        sizes.append(1)
        while len(sums) > 1 and sums[-2] * sizes[-1] > sums[-1] * sizes[-2]:
            sums[-2:] = [sums[-2] + sums[-1]]
            sizes[-2:] = [sizes[-2] + sizes[-1]]
    return np.repeat(np.array(sums) / np.array(sizes), np.array(sizes))


def monotone_fit(df: DataFrame, key: Sequence[str], col: str = "confirmed", order: str = "ds",
                 name: str = "fitted") -> DataFrame:
    """Replace each series by its closest non-decreasing series (isotonic regression)."""
    key = list(key)
    schema = df.select(*key, order, col).schema.add(name, "double")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        pdf[name] = pava(pdf[col].to_numpy(dtype=float))
        return pdf

    return df.select(*key, order, col).groupBy(*key).applyInPandas(fit, schema)


def fit_logistic(t: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float] | None:
    """Fit ``y = K / (1 + exp(-r (t - t0)))`` by least squares.

    For a fixed final size ``K`` the curve is linear in ``ln(K / y - 1)``, so
    ``r`` and ``t0`` come from a straight-line fit; ``K`` is searched on a
    logarithmic grid above the largest value, which grows while its upper end
    fits best, and then refined.  Returns ``(K, r, t0, rmse)``, or None when the
    series is too short or flat, or still grows exponentially: then no final
    size up to ``10 ** 8`` times the largest value fits better than larger ones.
    """
    t = np.asarray(t, dtype=float)
    y = np.asarray(y, dtype=float)
    ok = y > 0
    t, y = t[ok], y[ok]
    if len(y) < 5 or np.ptp(y) <= 0:
        return None
    ymax = y.max()

    def solve(k: float):
        z = np.log(k / y - 1.0)
        slope, intercept = np.polyfit(t, z, 1)
        r = -slope
        if r <= 0:
            return None
        t0 = intercept / r
        pred = k / (1.0 + np.exp(-r * (t - t0)))
        return float(np.sqrt(np.mean((pred - y) ** 2))), r, t0

    best = None
    grid = ymax * (1.0 + np.logspace(-4, 2, 120))
    reach = 2
    while True:
        for k in grid:
            s = solve(k)
            if s is not None and (best is None or s[0] < best[0]):
                best = (s[0], s[1], s[2], k)
        if best is None or best[3] < grid[-1]:
            break
        if reach == 8:
            return None
        grid = ymax * (1.0 + np.logspace(reach, reach + 2, 40))
        reach += 2
    if best is None:
        return None
    for _ in range(2):
        k0 = best[3]
        grid = np.linspace(max(ymax * (1 + 1e-6), k0 * 0.9), k0 * 1.1, 60)
        for k in grid:
            s = solve(k)
            if s is not None and (best is None or s[0] < best[0]):
                best = (s[0], s[1], s[2], k)
    rmse, r, t0, k = best
    return float(k), float(r), float(t0), float(rmse)
