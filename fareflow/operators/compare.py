"""Comparison of two states of a table, part by part.

Each part (a file, a month) gets a digest that doesn't depend on the order of its rows. Only
parts whose digests differ are compared row by row, so finding nothing costs one narrow
aggregation of either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.session import broadcast_if_small, cut_lineage


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row. Spark's hash passes over nulls, so their places are hashed too."""
    return F.xxhash64(*columns, F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns)))


def part_digests(rows: DataFrame, parts: list[str]) -> DataFrame:
    """Number of rows and digest of each part. Repeated rows count each time.

    The halves of the hashes are summed apart, so no sum overflows below 2**31 rows in a part.
    """
    hashed = rows.select(*parts, row_hash([c for c in rows.columns if c not in parts]).alias("_hash"))
    return hashed.groupBy(*parts).agg(F.count("*").alias("rows"), F.struct(
        F.sum(F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned("_hash", 32))).alias("digest"))


def changed_parts(stored: DataFrame, published: DataFrame, parts: list[str]) -> DataFrame:
    """Parts that differ, with their rows on either side; a part that one side lacks counts as empty there."""
    old = part_digests(stored, parts).withColumnsRenamed({"rows": "stored_rows", "digest": "_old"})
    new = part_digests(published, parts).withColumnsRenamed({"rows": "published_rows", "digest": "_new"})
    return old.join(new, parts, "full").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *parts, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_rows", "published_rows")))


def row_changes(stored: DataFrame, published: DataFrame, changed: DataFrame, parts: list[str]) -> DataFrame:
    """Rows of the changed parts that one side has more often, with ``difference`` (published less stored)."""
    few = broadcast_if_small(cut_lineage(changed.select(*parts)))
    side = lambda rows, sign: rows.select(*stored.columns, F.lit(sign).alias("_sign")).join(few, parts, "left_semi")
    both = side(stored, -1).unionByName(side(published, 1))
    return both.groupBy(*stored.columns).agg(F.sum("_sign").alias("difference")).where("difference <> 0")
