"""Null-safe arithmetic, equal-width buckets and great-circle distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Earth radius in miles used by the distance formula, and miles -> kilometres.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def safe_add(*cols: Column) -> Column:
    """Sum with each null taken as 0 (all null gives 0)."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])


def safe_subtract(*cols: Column) -> Column:
    """Left-to-right difference with each null taken as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(c, F.lit(0)) for c in cols])


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient, null when the denominator is 0 or null; never raises."""
    return numerator / F.nullif(denominator, F.lit(0))


def width_bucket(value: Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket with under- and overflow buckets.

    bucket = least(ceil((value - min) / bin), n + 1), plus 1 when value is an exact
    multiple of bin. Values below min give 0 or negative numbers as the formula
    yields, null gives null.
    """
    bin_width = (max_value - min_value) / num_buckets
    raw = F.least(F.ceil((value - F.lit(min_value)) / F.lit(bin_width)), F.lit(num_buckets + 1))
    exact = F.when(value % F.lit(bin_width) == 0, F.lit(1)).otherwise(F.lit(0))
    # least() skips nulls, so a null value is kept null explicitly.
    return F.when(value.isNull(), F.lit(None)).otherwise(raw + exact).cast("long")


def haversine_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Great-circle distance between two coordinate pairs in miles ('mi') or kilometres ('km')."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    r1, r2 = F.radians(lat1), F.radians(lat2)
    dlat = r2 - r1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(r1) * F.cos(r2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(value, digits)


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Round half away from zero."""
    return F.round(value, digits)
