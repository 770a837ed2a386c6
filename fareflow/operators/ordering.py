"""Global positions and pages of a sorted frame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the frame is range-partitioned and sorted by Spark, each row takes its index
inside its partition, and a per-partition offset (one row per partition, so tiny)
is added through a broadcast join. The sorted frame is checkpointed in between, so
the two passes see the same partitioning even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import cut_lineage


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position",
                         start: int = 1) -> DataFrame:
    """Add a 1-based ``name`` column giving each row's position in ``order_by`` order.

    Ties keep an arbitrary but fixed order; pass a full key to make positions
    deterministic.
    """
    sorted_df = (df.orderBy(*order_by)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = cut_lineage(sorted_df)
    per_part = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(start)
    # One row per partition of the sorted frame: bounded by the partition count.
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn(name, pos.cast("long"))
            .drop("_pid", "_mid", "_offset", "_first"))


def page(df: DataFrame, order_by: list[Column], offset: int, limit: int | None,
         name: str = "row_position") -> DataFrame:
    """Rows at positions offset+1 .. offset+limit (None: the last) of ``order_by`` order, with positions."""
    positioned = with_global_position(df, order_by, name).where(F.col(name) > offset)
    return positioned if limit is None else positioned.where(F.col(name) <= offset + limit)
