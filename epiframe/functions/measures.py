"""Arithmetic on case measures and coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_cases(confirmed: Column | str, deaths: Column | str, recovered: Column | str) -> Column:
    """Confirmed minus deaths minus recovered, taken after summing; may be negative."""
    return _col(confirmed) - (_col(deaths) + _col(recovered))


def rate_per_capita(count: Column | str, pop: Column | str, per: float = 1000.0) -> Column:
    """``per * count / pop``, unrounded; null when the population is null or zero."""
    return F.try_divide(F.lit(per) * _col(count), F.when(_col(pop) != 0, _col(pop)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when the denominator is zero or null."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def axis_by_sign(c: Column | str) -> Column:
    """Label a coordinate by sign: negative numbers are longitudes, others latitudes."""
    return F.when(_col(c) < 0, F.lit("lon")).otherwise(F.lit("lat"))


def mercator_x(lon: Column | str) -> Column:
    """Mercator x on a unit sphere centred at longitude 0: longitude in radians."""
    return F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """Mercator y on a unit sphere; null at or beyond the poles."""
    phi = F.radians(_col(lat))
    return F.when(F.abs(_col(lat)) < 90, F.log(F.tan(F.lit(math.pi / 4) + phi / 2)))
