"""Joins that treat missing keys as equal, as the case tables need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def null_safe_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; key columns appear once, from the left.

    Catalyst plans ``<=>`` on every key as an ordinary hash or sort-merge
    equi-join (it coalesces the keys), so this costs the same as ``==``.
    """
    keys = _keys(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def keep_members(df: DataFrame, members: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key appears in ``members``; repeats in ``members`` do not multiply rows."""
    keys = _keys(key)
    return null_safe_join(df, members.select(*keys), keys, "left_semi")


def inner_join_keys(left: DataFrame, right: DataFrame, on: str | Sequence[str] | None = None) -> DataFrame:
    """Inner join on named keys, or on all shared columns, null matching null."""
    keys = _keys(on) if on is not None else [c for c in left.columns if c in right.columns]
    return null_safe_join(left, right, keys, "inner")


def lookup_join(facts: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join a dimension on exact key text; unmatched facts keep null attributes."""
    return facts.join(dim, _keys(key), "left")


def attach_geometry(facts: DataFrame, vertices: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner join of facts and outline vertices on exact key text."""
    return facts.join(vertices, _keys(key), "inner")


def missing_keys(facts: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Distinct fact keys with no match in ``dim``."""
    keys = _keys(key)
    return facts.select(*keys).distinct().join(dim.select(*keys).distinct(), keys, "left_anti")
