"""Column selection, unions, pivots, unpivots, frequency lists and deduplication.

All operators work on any DataFrame and take column names as parameters; names
compare case-insensitively where a table's columns are introspected.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.ordering import with_global_position


def star(df: DataFrame, except_: list[str] | None = None, prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> DataFrame:
    """All columns except ``except_`` (case-insensitive), renamed prefix + name + suffix."""
    excluded = {c.lower() for c in (except_ or [])}
    keep = [c for c in df.columns if c.lower() not in excluded]
    if not keep:
        raise ValueError("star: every column is excepted, nothing left to select")
    src = df.alias(relation_alias) if relation_alias else df
    return src.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in keep])


def filtered_columns(df: DataFrame, except_: list[str] | None = None) -> list[str]:
    """Column names of ``df`` minus ``except_`` (case-insensitive), in table order."""
    excluded = {c.lower() for c in (except_ or [])}
    return [c for c in df.columns if c.lower() not in excluded]


def union_relations(relations: dict[str, DataFrame], include: list[str] | None = None,
                    exclude: list[str] | None = None, source_column_name: str = "_source_relation",
                    where: str | Column | None = None,
                    column_override: dict[str, T.DataType] | None = None) -> DataFrame:
    """Union by column name over the superset of columns, tagging each row's relation.

    Names compare case-insensitively; the first spelling seen is kept. A column
    absent from a relation is null there. When a name has different types, the
    first type seen wins unless ``column_override`` names one; values are cast.
    ``where`` filters each relation before the union.
    """
    if include and exclude:
        raise ValueError("union_relations: give include or exclude, not both")
    inc = {c.lower() for c in include} if include else None
    exc = {c.lower() for c in (exclude or [])}
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    spelling: dict[str, str] = {}
    for df in relations.values():
        for fld in df.schema.fields:
            key = fld.name.lower()
            if (inc is not None and key not in inc) or key in exc:
                continue
            if key not in spelling:
                spelling[key] = fld.name
                order.append(key)
                types[key] = overrides.get(key, fld.dataType)
    parts = []
    for name, df in relations.items():
        if where is not None:
            df = df.where(where)
        present = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column_name)]
        for key in order:
            target = types[key]
            if key in present:
                cols.append(F.col(f"`{present[key]}`").cast(target).alias(spelling[key]))
            else:
                cols.append(F.lit(None).cast(target).alias(spelling[key]))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def relations_by_pattern(names: list[str], pattern: str, exclude: str | None = None) -> list[str]:
    """Names matching LIKE ``pattern`` case-insensitively and not matching ``exclude``."""
    inc = re.compile(like_to_regex(pattern), re.IGNORECASE)
    exc = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    return sorted(n for n in names if inc.match(n) and not (exc and exc.match(n)))


def union_tables_by_pattern(spark: SparkSession, pattern: str, exclude: str | None = None,
                            database: str | None = None, **kwargs) -> DataFrame | None:
    """Union (by column name) every catalog table whose name matches ``pattern``."""
    names = [t.name for t in spark.catalog.listTables(database)]
    matched = relations_by_pattern(names, pattern, exclude)
    if not matched:
        return None
    return union_relations({n: spark.table(n) for n in matched}, **kwargs)


def unpivot(df: DataFrame, ids: list[str], values: list[str], field_name: str = "field_name",
            value_name: str = "value", cast_to: T.DataType | str = "double") -> DataFrame:
    """One row per input row and value column: ids, the column name, its value (nulls kept)."""
    cast_cols = [F.col(f"`{c}`").cast(cast_to).alias(c) for c in values]
    wide = df.select(*[F.col(f"`{c}`") for c in ids], *cast_cols)
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias(field_name), F.col(f"`{c}`").alias(value_name))
                                 for c in values]))
    return wide.select(*ids, stacked)


def pivot_counts(df: DataFrame, group_by: list[str | Column], column: Column,
                 values: dict, other_alias: str | None = None) -> DataFrame:
    """One count column per value of ``column`` (0 for empty cells), plus an 'other' count.

    Conditional aggregates keep the result at one row per group with a fixed set of
    columns; unlike ``groupBy().pivot()`` no distinct-values pass is needed and
    empty cells are 0, not null.
    """
    aggs = [F.count_if(column == F.lit(v)).alias(alias) for v, alias in values.items()]
    if other_alias:
        listed = column.isin(list(values.keys()))
        aggs.append(F.count_if(column.isNull() | ~listed).alias(other_alias))
    return df.groupBy(*group_by).agg(*aggs)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """'' becomes null in every string column; other columns unchanged."""
    cols = []
    for fld in df.schema.fields:
        c = F.col(f"`{fld.name}`")
        cols.append(F.nullif(c, F.lit("")).alias(fld.name) if isinstance(fld.dataType, T.StringType) else c)
    return df.select(*cols)


def column_values_by_frequency(df: DataFrame, column: str, where: str | Column | None = None,
                               max_records: int | None = None) -> DataFrame:
    """Distinct values with their row counts, most frequent first, nulls as a value.

    position ranks by n descending, then value ascending with null last. The
    aggregation runs map-side first. A top-k request is a distributed top-k
    (each task keeps k rows); the full list is numbered by a distributed global
    sort, so a high-cardinality column never lands in one task.
    """
    src = df.where(where) if where is not None else df
    counts = src.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc_nulls_last("value")]
    if max_records is not None:
        top = counts.orderBy(*order).limit(max_records)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        ranked = with_global_position(counts, order, "position")
    return ranked.select("position", "value", "n")


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """First row per key under ``order_by``.

    ``row_number() = 1`` over the key; Catalyst turns the filter into a per-key
    group limit, so each task keeps one running row per key before sorting.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def date_spine(spark: SparkSession, start: str, end: str, datepart: str = "day") -> DataFrame:
    """One row per ``datepart`` step from ``start`` up to, not including, ``end``."""
    unit = {"day": "1 day", "hour": "1 hour", "week": "7 days", "month": "1 month"}[datepart]
    col = f"date_{datepart}"
    is_date = datepart in ("day", "week", "month")
    cast = "date" if is_date else "timestamp"
    seq = F.sequence(F.lit(start).cast(cast), F.lit(end).cast(cast), F.expr(f"interval {unit}"))
    return spark.range(1).select(F.explode(seq).alias(col)).where(F.col(col) < F.lit(end).cast(cast))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """generated_number 1..upper_bound."""
    if upper_bound <= 0:
        raise ValueError("generate_series: upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def group_by_ordinal(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Group by the first ``n`` columns of ``df`` (GROUP BY 1..n) and apply ``aggs``."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def pivot(df: DataFrame, group_by: list[str | Column], column: Column, values: list, agg: str = "sum",
          then_value=1, else_value=0, prefix: str = "", suffix: str = "") -> DataFrame:
    """One aggregate column per value: agg(CASE WHEN column = value THEN then ELSE else END).

    Column names are prefix + value + suffix. With agg='count' pass
    ``else_value=None``, otherwise the else branch is counted too.
    """
    fn = getattr(F, agg)
    cols = []
    for v in values:
        branch = F.when(column == F.lit(v), F.lit(then_value))
        branch = branch.otherwise(F.lit(else_value)) if else_value is not None else branch
        cols.append(fn(branch).alias(f"{prefix}{v}{suffix}"))
    return df.groupBy(*group_by).agg(*cols)


def relations_by_prefix(names: list[str], prefix: str, exclude: str | None = None) -> list[str]:
    """Names starting with ``prefix`` (case-insensitive), minus LIKE ``exclude``."""
    return relations_by_pattern(names, prefix.replace("%", r"\%") + "%", exclude)
