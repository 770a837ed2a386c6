"""Hourly time-series operators on long frames keyed by group columns.

A series is a set of rows (group keys..., ts, value). All operators are DataFrame
expressions. The two exponential smoothers are recurrences in time order, of which each
step is a linear map of the level before. Such maps combine: running products and sums
give the levels within a month from any start, and a short fold over the months of a
group gives their starts (``linear_scan``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import broadcast_if_small


def _bounds(observed: DataFrame, ts: str):
    return observed.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()


def _segments(observed: DataFrame, keys: list[str], ts: str, lo, hi) -> DataFrame:
    """Each observation row with the hours it stands for, as ``_hour``.

    An observation covers its own hour up to the hour before the group's next
    observation (the last one: up to ``hi``); the first one of a group also covers
    the hours from ``lo`` up to itself. The hours are generated where the
    observation rows are, so a dense series is built without a join or a sort of
    the grid.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    one_hour = F.expr("interval 1 hour")
    seg = observed.withColumn("_next", F.lead(ts).over(w)).withColumn("_rn", F.row_number().over(w))
    start = F.when(F.col("_rn") == 1, F.lit(lo).cast("timestamp")).otherwise(F.col(ts))
    end = F.coalesce(F.col("_next") - one_hour, F.lit(hi).cast("timestamp"))
    return seg.select("*", F.explode(F.sequence(start, end, one_hour)).alias("_hour"))


def densify(observed: DataFrame, keys: list[str], ts: str, value: str, out: str | None = None) -> DataFrame:
    """Expand each group to the global hourly range of ``observed``; unobserved hours get null.

    The range is one global min..max over all rows (not per group); rows must be
    unique per (keys, ts).
    """
    out = out or value
    bounds = _bounds(observed, ts)
    if bounds["lo"] is None:
        return observed.sparkSession.createDataFrame([], observed.select(*keys, ts, F.col(value).alias(out)).schema)
    seg = _segments(observed.select(*keys, ts, value), keys, ts, bounds["lo"], bounds["hi"])
    cell = F.when(F.col("_hour") == F.col(ts), F.col(value))
    return seg.select(*keys, F.col("_hour").alias(ts), cell.alias(out))


def linear_scan(rows: DataFrame, keys: list[str], ts: str, maps: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add the level of each recurrence ``level = factor * previous level + term`` to the rows.

    ``maps`` has factor (above 0) and term (0 or more) by output column. Rows are unique per
    (keys, ts); a group starts at level 0. No value is ever negative, so the running sums lose
    no precision, and within a month the products stay far from the limits of a double.
    """
    in_month = Window.partitionBy(*keys, "_month").orderBy(ts)
    steps = rows.withColumn("_month", F.year(ts) * 12 + F.month(ts)).withColumn("_place", F.row_number().over(in_month))
    # The first factor of a month only bears on the level before it, from which it may be far away.
    steps = steps.select("*", *(c for name, (factor, _) in maps.items() for c in (
        F.first(factor).over(in_month).alias(f"_lead_{name}"),
        F.sum(F.when(F.col("_place") > 1, F.log(factor)).otherwise(0.0)).over(in_month).alias(f"_log_{name}"))))
    steps = steps.select("*", *((F.exp(f"_log_{name}") * F.sum(term * F.exp(-F.col(f"_log_{name}"))).over(in_month)).alias(f"_own_{name}")
                                for name, (_, term) in maps.items()))
    whole = lambda name: F.col(f"_lead_{name}") * F.exp(f"_log_{name}")
    ends = steps.groupBy(*keys, "_month").agg(*(F.max_by(F.struct(whole(name).alias("factor"), F.col(f"_own_{name}").alias("term")), ts)
                                                .alias(f"_map_{name}") for name in maps))
    months = ends.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_month", *(f"_map_{name}" for name in maps)))).alias("_maps"))

    def starts(name: str) -> Column:
        after = lambda levels, step: F.concat(levels, F.array(step[f"_map_{name}"]["factor"] * F.element_at(levels, -1)
                                                              + step[f"_map_{name}"]["term"]))
        return F.aggregate("_maps", F.array(F.lit(0.0)), after).alias(f"_start_{name}")

    months = months.select(*keys, F.col("_maps")["_month"].alias("_month"), *(starts(name) for name in maps))
    zipped = F.arrays_zip("_month", *(F.slice(f"_start_{name}", F.lit(1), F.size("_month")).alias(f"_start_{name}") for name in maps))
    months = months.select(*keys, F.inline(zipped))
    out = steps.join(months.toDF(*keys, "_month", *(f"_start_{name}" for name in maps)), [*keys, "_month"])
    return out.select(*rows.columns, *((whole(name) * F.col(f"_start_{name}") + F.col(f"_own_{name}")).alias(name) for name in maps))


def ewma_levels(observed: DataFrame, keys: list[str], ts: str, value: str, span: int = 24) -> DataFrame:
    """Observation rows with the smoothed level ``_level`` after each of them (adjust=False).

    y1 = x1; yn = (w*y(n-1) + a*xn) / (w + a) with w = (1 - a) ** gap (gap in hours).
    """
    alpha = 2.0 / (span + 1.0)
    before = F.lag(ts).over(Window.partitionBy(*keys).orderBy(ts))
    gap = (F.unix_seconds(F.col(ts)) - F.unix_seconds("_before")) / 3600
    weighed = (observed.select(*keys, ts, value, before.alias("_before"))
               .withColumn("_weight", F.pow(F.lit(1 - alpha), gap)))
    first = F.col("_before").isNull()
    factor = F.when(first, 1.0).otherwise(F.col("_weight") / (F.col("_weight") + alpha))
    term = F.when(first, F.col(value).cast("double")).otherwise(alpha * F.col(value) / (F.col("_weight") + alpha))
    return linear_scan(weighed, keys, ts, {"_level": (factor, term)}).select(*keys, ts, value, "_level")


def ewma_fill(observed: DataFrame, keys: list[str], ts: str, value: str, out: str, span: int = 24,
              lo=None, hi=None) -> DataFrame:
    """Dense hourly series from ``lo`` to ``hi`` (default: global bounds of ``observed``) with gaps filled.

    Observed hours keep their value; an unobserved hour takes the smoothed level
    (span ``span``, gaps weighted by (1-a)^hours) of the latest earlier observation,
    truncated toward zero; hours before a group's first observation get 0. The
    recurrence runs over observation rows only; the hours are generated per observation.
    """
    if lo is None or hi is None:
        bounds = _bounds(observed, ts)
        if bounds["lo"] is None:
            return observed.sparkSession.createDataFrame(
                [], observed.select(*keys, ts, F.col(value).alias(out).cast("long")).schema)
        lo, hi = lo or bounds["lo"], hi or bounds["hi"]
    seg = _segments(ewma_levels(observed, keys, ts, value, span), keys, ts, lo, hi)
    hour, at = F.col("_hour"), F.col(ts)
    cell = (F.when(hour == at, F.col(value).cast("double"))
            .when(hour < at, F.lit(0.0))
            .otherwise(F.col("_level") + 1e-9))  # a whole number stays one, whatever rounding did to it
    # Casting a double to long truncates toward zero.
    return seg.select(*keys, hour.alias(ts), cell.cast("long").alias(out))


def ema_features(series: DataFrame, keys: list[str], ts: str, value: str, spans: list[int],
                 prefix: str = "ema_") -> DataFrame:
    """ema_w = sum((1-a)^i x(t-i)) / sum((1-a)^i), a = 2/(w+1), for each span w."""
    keep = {span: 1 - 2.0 / (span + 1.0) for span in spans}
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(ts))
    sums = linear_scan(series.select(*keys, ts, value, nth.alias("_nth")), keys, ts,
                       {f"{prefix}{span}": (F.lit(k), F.col(value).cast("double")) for span, k in keep.items()})
    return sums.select(*keys, ts, value, *((F.col(f"{prefix}{span}") * (1 - k) / (1 - F.pow(F.lit(k), "_nth"))).alias(f"{prefix}{span}")
                                           for span, k in keep.items()))


def lag_features(series: DataFrame, keys: list[str], ts: str, value: str, lags: list[int],
                 fill: str = "ffill_zero", mean_col: str | None = None) -> DataFrame:
    """lag_{k}h = value k rows earlier in the group's time order.

    fill 'ffill_zero' (training mode): a missing lag takes the latest earlier
    non-null lag of the group, else 0. fill 'ffill_mean_zero' (scoring mode):
    the latest earlier non-null lag, else ``mean_col``, else 0.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    out = series
    for k in lags:
        name = f"lag_{k}h"
        raw = F.lag(F.col(value), k).over(w).cast("double")
        out = out.withColumn(name, raw)
        filled = F.last(F.col(name), ignorenulls=True).over(upto)
        if fill == "ffill_mean_zero" and mean_col:
            filled = F.coalesce(filled, F.col(mean_col))
        out = out.withColumn(name, F.coalesce(filled, F.lit(0.0)))
    return out


def rolling_means(series: DataFrame, keys: list[str], ts: str, value: str, windows: list[int],
                  prefix: str = "rolling_mean_") -> DataFrame:
    """Mean over the current row and up to w-1 preceding rows, for each window w."""
    w = Window.partitionBy(*keys).orderBy(ts)
    cols = [F.avg(F.col(value)).over(w.rowsBetween(-(k - 1), 0)).alias(f"{prefix}{k}") for k in windows]
    return series.select("*", *cols)


def value_hours_before(series: DataFrame, keys: list[str], ts: str, value: str, hours: int, out: str) -> DataFrame:
    """``out`` = value of the same group exactly ``hours`` hours earlier (null if absent).

    A range frame on epoch seconds reads the row at that exact time, so gaps in
    a series never shift the comparison.
    """
    secs = F.unix_seconds(F.col(ts))
    w = Window.partitionBy(*keys).orderBy(secs).rangeBetween(-hours * 3600, -hours * 3600)
    return series.withColumn(out, F.first(F.col(value)).over(w))


def group_filter(rows: DataFrame, keys: list[str], tuples: list[tuple] | None) -> DataFrame:
    """Rows matching any of the partial key tuples (None fields are not compared)."""
    if not tuples:
        return rows
    cond = F.lit(False)
    for tup in tuples:
        part = F.lit(True)
        for k, v in zip(keys, tup):
            if v is not None:
                part = part & (F.col(k) == F.lit(v))
        cond = cond | part
    return rows.where(cond)


def keep_well_observed(rows: DataFrame, keys: list[str], min_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows of groups (no null key) with at least ``min_rows`` rows, and the kept groups.

    The per-group counts have one row per group; they are joined back by
    broadcast once their size is checked.
    """
    non_null = rows.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys else rows
    counts = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("hours"))
    kept = counts.where(F.col("hours") >= min_rows)
    return non_null.join(broadcast_if_small(kept.select(*keys)), keys, "left_semi"), kept


def cyclical_pairs(col: Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * col.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
