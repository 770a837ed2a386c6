"""Data-quality checks. Each check returns the violating rows; zero rows is a pass.

Checks take the frame(s) and column names as parameters and an optional ``where``
filter applied first. ``summarize`` turns violation counts into warn/error flags.

Ordered checks (``mutually_exclusive_ranges``, ``sequential_values``) need each
row's neighbour in sort order. A window partitioned only by the check's keys would
put a hot key (one zone holding a tenth of all trips) into one task, so the
neighbour is found per (key, time bucket) and the rows at a bucket's edge take it
from a small per-bucket table instead (see ``neighbor``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import broadcast_if_small


def _filtered(df: DataFrame, where) -> DataFrame:
    return df.where(where) if where is not None else df


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True,
                   where=None) -> DataFrame:
    """Rows whose value is below ``min_value`` or above ``max_value``; nulls pass."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | (~(c >= min_value) if inclusive else ~(c > min_value))
    if max_value is not None:
        bad = bad | (~(c <= max_value) if inclusive else ~(c < max_value))
    return _filtered(df, where).where(bad)


def at_least_one(df: DataFrame, column: str, group_by: list[str] | None = None, where=None) -> DataFrame:
    """Groups (or the whole table) where ``column`` has no non-null value."""
    src = _filtered(df, where)
    if group_by:
        counts = src.groupBy(*group_by).agg(F.count(column).alias("non_null"))
    else:
        counts = src.agg(F.count(column).alias("non_null"))
    return counts.where(F.col("non_null") == 0)


def cardinality_equality(left: DataFrame, left_column: str, right: DataFrame, right_column: str) -> DataFrame:
    """(value, count) pairs present on one side only, with side 'left' or 'right'.

    Each side is counted per value (nulls are a value); the tagged counts are
    grouped once by (value, n) and pairs seen on a single side are returned.
    """
    lc = left.groupBy(F.col(left_column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    rc = right.groupBy(F.col(right_column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    tagged = lc.withColumn("side", F.lit("left")).unionByName(rc.withColumn("side", F.lit("right")))
    pairs = tagged.groupBy("value", "n").agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
    return pairs.where(F.col("lo") == F.col("hi")).select(F.col("lo").alias("side"), "value", "n")


def equal_rowcount(left: DataFrame, right: DataFrame, left_group: str | None = None,
                   right_group: str | None = None, key_name: str = "file") -> DataFrame:
    """Row counts of two frames per group, their absolute difference and the total.

    A group missing on one side counts 0 rows there, and its difference is 0: the
    difference of a missing count is null and null differences add nothing.
    """
    if left_group:
        lc = left.groupBy(F.col(left_group).alias(key_name)).agg(F.count(F.lit(1)).alias("n_left"))
        rc = right.groupBy(F.col(right_group).alias(key_name)).agg(F.count(F.lit(1)).alias("n_right"))
        joined = lc.join(rc, key_name, "full")
    else:
        joined = left.agg(F.count(F.lit(1)).alias("n_left")).crossJoin(
            right.agg(F.count(F.lit(1)).alias("n_right")))
        joined = joined.withColumn(key_name, F.lit(None).cast("string"))
    diff = F.coalesce(F.abs(F.col("n_left") - F.col("n_right")), F.lit(0)).cast("long")
    out = joined.select(key_name, F.coalesce("n_left", F.lit(0)).cast("long").alias("n_left"),
                        F.coalesce("n_right", F.lit(0)).cast("long").alias("n_right"), diff.alias("diff"))
    total = out.agg(F.sum("diff")).first()[0] or 0
    return out.withColumn("failures", F.lit(int(total)).cast("long"))


def equality(left: DataFrame, right: DataFrame, columns: list[str] | None = None,
             precision: int | None = None, exclude: list[str] | None = None) -> DataFrame:
    """Distinct rows on one side only (set semantics), tagged 'left' or 'right'.

    Numeric columns are rounded half-to-even to ``precision`` digits first.
    Differing column sets are an error.
    """
    lcols = {c.lower(): c for c in left.columns}
    rcols = {c.lower(): c for c in right.columns}
    if columns is None:
        if set(lcols) != set(rcols):
            raise ValueError(f"equality: column sets differ: {sorted(set(lcols) ^ set(rcols))}")
        columns = [lcols[k] for k in lcols if k not in {e.lower() for e in (exclude or [])}]
    missing = [c for c in columns if c.lower() not in lcols or c.lower() not in rcols]
    if missing:
        raise ValueError(f"equality: columns missing on one side: {missing}")

    def prepared(df: DataFrame, names: dict) -> DataFrame:
        cols = []
        for c in columns:
            col = F.col(f"`{names[c.lower()]}`")
            dtype = df.schema[names[c.lower()]].dataType.typeName()
            if precision is not None and dtype in ("float", "double", "decimal"):
                col = F.bround(col.cast("double"), precision)
            cols.append(col.alias(c))
        return df.select(*cols)

    tagged = (prepared(left, lcols).withColumn("_side", F.lit(1))
              .unionByName(prepared(right, rcols).withColumn("_side", F.lit(2))))
    flags = tagged.groupBy(*columns).agg(F.bit_or("_side").alias("_sides"))
    one_side = flags.where(F.col("_sides") != 3)
    return one_side.select(F.when(F.col("_sides") == 1, "left").otherwise("right").alias("side"), *columns)


def expression_is_true(df: DataFrame, expression: Column | str, where=None) -> DataFrame:
    """Rows where ``expression`` is false; rows where it is null pass."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return _filtered(df, where).where(~expr)


def fewer_rows_than(left: DataFrame, right: DataFrame, left_group: Column, right_group: Column,
                    key_name: str = "group", left_name: str = "n_left",
                    right_name: str = "n_right") -> DataFrame:
    """Groups where ``left`` does not have fewer rows than ``right`` (missing side = 0)."""
    lc = left.groupBy(left_group.alias(key_name)).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.groupBy(right_group.alias(key_name)).agg(F.count(F.lit(1)).alias(right_name))
    joined = lc.join(rc, key_name, "full").select(
        key_name, F.coalesce(left_name, F.lit(0)).alias(left_name), F.coalesce(right_name, F.lit(0)).alias(right_name))
    return joined.where(F.col(left_name) >= F.col(right_name))


def neighbor(df: DataFrame, keys: list[str], order: list[Column], value: Column, out: str,
             direction: str = "next", bucket: Column | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the next (or previous) row of the same key in ``order``.

    ``order`` holds plain expressions sorted ascending (nulls first).

    ``bucket`` must be non-decreasing in ``order`` (e.g. the hour of the sort
    timestamp). Rows are then windowed per (key, bucket), which bounds a window
    partition even when one key holds a large share of the rows; a bucket's edge
    row takes its neighbour from the adjacent non-empty bucket of the same key,
    found on a per-bucket table of one row per (key, bucket).
    """
    nxt = direction == "next"
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, F.lead(value).over(w) if nxt else F.lag(value).over(w))
    part = [*keys, "_bucket"]
    t = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    t = (t.withColumn(out, F.lead(value).over(w) if nxt else F.lag(value).over(w))
         .withColumn("_rn", F.row_number().over(w))
         .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    edge = (F.col("_rn") == F.col("_cnt")) if nxt else (F.col("_rn") == 1)
    ordering = F.struct(*order)
    per_bucket = t.groupBy(*part).agg(
        (F.min_by(value, ordering) if nxt else F.max_by(value, ordering)).alias("_edge_value"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.withColumn(
        "_adjacent", F.lead("_edge_value").over(wb) if nxt else F.lag("_edge_value").over(wb))
    joined = _join_null_safe(t, per_bucket.select(*part, "_adjacent"), part)
    return (joined.withColumn(out, F.when(edge, F.col("_adjacent")).otherwise(F.col(out)))
            .drop("_bucket", "_rn", "_cnt", "_adjacent"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null equals null; keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: list[str] | None = None,
                              gaps: str = "allowed", zero_length_allowed: bool = False,
                              bucket: Column | None = None, where=None) -> DataFrame:
    """Rows whose range [lower, upper) is inverted, empty, or conflicts with the next range.

    Per partition, rows are ordered by lower then upper bound. ``gaps``:
    'allowed' fails when upper > next lower, 'not_allowed' when upper != next
    lower, 'required' when upper >= next lower. Null bounds fail.
    """
    keys = partition_by or []
    src = _filtered(df, where)
    with_next = neighbor(src, keys, [F.col(lower), F.col(upper)],
                         F.col(lower), "next_lower", "next", bucket)
    lo, hi, nxt = F.col(lower), F.col(upper), F.col("next_lower")
    bad_bounds = lo.isNull() | hi.isNull() | (lo > hi)
    if not zero_length_allowed:
        bad_bounds = bad_bounds | (lo == hi)
    if gaps == "allowed":
        bad_next = hi > nxt
    elif gaps == "not_allowed":
        bad_next = hi != nxt
    elif gaps == "required":
        bad_next = hi >= nxt
    else:
        raise ValueError(f"gaps must be allowed, not_allowed or required, got {gaps!r}")
    return with_next.where(bad_bounds | (nxt.isNotNull() & F.coalesce(bad_next, F.lit(False))))


def not_accepted_values(df: DataFrame, column: str, values: list, where=None) -> DataFrame:
    """Distinct values of ``column`` that appear in the forbidden ``values``."""
    return (_filtered(df, where).where(F.col(column).isin(values))
            .select(F.col(column).alias("value")).distinct())


def not_constant(df: DataFrame, column: str, group_by: list[str] | None = None, where=None) -> DataFrame:
    """Groups whose non-null values of ``column`` are all equal (exactly one distinct value).

    min = max over the non-null values decides it without a distinct-count
    expansion; a group of only nulls has null min and passes.
    """
    src = _filtered(df, where)
    aggs = [F.min(column).alias("_lo"), F.max(column).alias("_hi")]
    grouped = src.groupBy(*group_by).agg(*aggs) if group_by else src.agg(*aggs)
    failing = grouped.where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
    return failing.select(*(group_by or []), F.lit(1).cast("long").alias("distinct_values"))


def not_empty_string(df: DataFrame, column: str, trim: bool = True, where=None) -> DataFrame:
    """Rows whose value is '' (after trimming blanks when ``trim``); nulls pass."""
    c = F.trim(F.col(column)) if trim else F.col(column)
    return _filtered(df, where).where(c == "")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: list[str] | None = None, where=None) -> DataFrame:
    """Groups whose share of non-null values lies outside [at_least, at_most]."""
    src = _filtered(df, where)
    prop = (F.count(column) / F.count(F.lit(1))).alias("proportion")
    grouped = src.groupBy(*group_by).agg(prop) if group_by else src.agg(prop)
    return grouped.where((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def recency(relations: dict[str, DataFrame], field: str, interval: str, now=None,
            ignore_time: bool = False, name_column: str = "relation") -> DataFrame:
    """Relations whose newest ``field`` is older than ``now - interval``.

    ``interval`` is a Spark interval literal such as '2 days'; ``now`` defaults to
    the query time. With ``ignore_time`` dates are compared. A relation without rows passes.
    """
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    threshold = now_col - F.expr(f"interval {interval}")
    parts = [df.agg(F.max(field).alias("most_recent")).select(F.lit(name).alias(name_column), "most_recent")
             for name, df in relations.items()]
    latest = reduce(lambda a, b: a.unionByName(b), parts)
    if ignore_time:
        cond = F.to_date("most_recent") < F.to_date(threshold)
    else:
        cond = F.col("most_recent") < threshold
    return latest.where(cond)


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition=None, to_condition=None, broadcast_parent: bool = False) -> DataFrame:
    """Child rows (meeting ``from_condition``) whose non-null key matches no parent key.

    With ``broadcast_parent`` the distinct parent keys are broadcast when their
    count is within the broadcast bound (a lookup table), else the anti join shuffles.
    """
    kids = _filtered(child, from_condition).where(F.col(column).isNotNull())
    keys = _filtered(parent, to_condition).select(F.col(field).alias("_parent_key")).distinct()
    if broadcast_parent:
        keys = broadcast_if_small(keys)
    return kids.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      group_by: list[str] | None = None, bucket: Column | None = None,
                      where=None) -> DataFrame:
    """Rows whose value differs from the previous row's value plus ``interval``.

    The first row of a group passes. With ``datepart`` (e.g. 'HOUR') the value is a
    timestamp and the step is ``interval`` units of it.
    """
    src = _filtered(df, where)
    with_prev = neighbor(src, group_by or [], [F.col(column)], F.col(column), "previous_value",
                         "previous", bucket)
    if datepart:
        expected = F.timestamp_add(datepart, F.lit(interval), F.col("previous_value"))
    else:
        expected = F.col("previous_value") + F.lit(interval)
    return with_prev.where(F.col("previous_value").isNotNull() & (F.col(column) != expected))


def unique_combination(df: DataFrame, columns: list[Column | str], where=None) -> DataFrame:
    """Combinations of ``columns`` that occur on more than one row (nulls form a value)."""
    return (_filtered(df, where).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    return _filtered(df, where).where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: list, where=None) -> DataFrame:
    """Rows whose non-null value is not in ``values``."""
    return _filtered(df, where).where(~F.col(column).isin(values))


def assert_equal(df: DataFrame, actual: Column, expected: Column, null_safe: bool = False) -> DataFrame:
    """Rows where ``actual`` differs from ``expected``.

    By default a null side passes; with ``null_safe`` exactly one null side fails.
    """
    differs = ~actual.eqNullSafe(expected) if null_safe else (actual != expected)
    return df.where(differs)


def columns_match_set(actual: list[str], expected: list[str]) -> tuple[list[str], list[str]]:
    """Names expected but absent, and present but not expected (case-insensitive)."""
    a = {c.lower(): c for c in actual}
    e = {c.lower(): c for c in expected}
    return [e[k] for k in e if k not in a], [a[k] for k in a if k not in e]


def summarize(failures: DataFrame, warn_after: int = 0, error_after: int = 0) -> DataFrame:
    """Add should_warn / should_error to a (check_name, failures) frame."""
    return failures.select("check_name", F.col("failures").cast("long").alias("failures"),
                           (F.col("failures") > warn_after).alias("should_warn"),
                           (F.col("failures") > error_after).alias("should_error"))
