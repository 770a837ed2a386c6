"""Incremental table maintenance: watermarks and delete+insert upserts.

An upsert stores the batch once, as new folders of the table. Of the stored months only those
that lose a row are written anew, without the rows that the batch replaces; months that merely
gain rows are not even read in full. Nothing is visible before the new state is published (see
``fareflow.sources.snapshots``), so a stopped run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import BROADCAST_MAX_ROWS, cut_lineage
from fareflow.sources.snapshots import PARTITION, Snapshot, month_partition, months_of

EPOCH = dt.datetime(1970, 1, 1)


def watermark(target: DataFrame | None, column: str) -> dt.datetime:
    """Largest ``column`` of the target, or 1970-01-01 when the target is empty or absent.

    ``max`` over no rows is null, and ``x > null`` would drop every batch row.
    """
    if target is None:
        return EPOCH
    value = target.agg(F.max(column)).first()[0]
    return value if value is not None else EPOCH


def newer_than(batch: DataFrame, column: str, mark: dt.datetime) -> DataFrame:
    """Batch rows with ``column`` strictly after the watermark."""
    return batch.where(F.col(column) > F.lit(mark).cast("timestamp"))


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs in no batch row, plus every batch row.

    Rows within the batch are kept as they are; a batch key removes all target
    rows with that key; null keys never match, so they are never removed.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


@dataclass
class Upsert:
    """A draft of the tables after an upsert, with the rows that came and went."""

    tables: Snapshot
    added: DataFrame
    removed: DataFrame


def upsert(tables: Snapshot, table: str, batch: DataFrame, keys: list[str], time_col: str, gather: bool = True) -> Upsert:
    """Apply ``batch`` to a table by delete+insert on ``keys`` (see ``delete_insert``).

    ``keys`` must contain ``time_col``, so that rows sharing a key share a month; rows without
    a time form a partition of their own, and as null keys match nothing, they all stay.
    ``gather=False`` suits a batch read from a table by month: its rows are together already.
    """
    part = tables.write(batch.withColumn(PARTITION, month_partition(F.col(time_col))), table, gather=gather)
    added = tables.rows_of(part)
    if not tables.has(table):
        return Upsert(tables.with_parts(part), added, added.limit(0))
    # Most keys of a batch are new. Only those that the table has as well decide what goes.
    stored = tables.read(table, months_of(added)).select(*keys)
    shared = cut_lineage(added.select(*keys, PARTITION).join(stored, keys, "left_semi").distinct())
    losing, few = months_of(shared), shared.count() <= BROADCAST_MAX_ROWS
    shared = F.broadcast(shared.select(*keys)) if few else shared.select(*keys)
    stored = tables.read(table, losing)
    # Without a shuffle in the join, the rows of a month are still together.
    kept = tables.write(stored.join(shared, keys, "left_anti").select(*stored.columns), table, losing, gather=not few)
    return Upsert(tables.with_parts(kept, part), added, stored.join(shared, keys, "left_semi").select(*stored.columns))


def replace_files(tables: Snapshot, table: str, files: list[str], rows: DataFrame, time_col: str) -> Upsert:
    """Put ``rows`` in the place of all rows that came from ``files`` (column file_name).

    Rows of other files stay, whatever their keys. The months that lose rows are found on the
    file_name column alone.
    """
    part = tables.write(rows.withColumn(PARTITION, month_partition(F.col(time_col))), table)
    if not tables.has(table):
        return Upsert(tables.with_parts(part), tables.rows_of(part), tables.rows_of(part).limit(0))
    ours = F.coalesce(F.col("file_name").isin(files), F.lit(False))
    losing = months_of(tables.read(table).where(ours))
    stored = tables.read(table, losing)
    kept = tables.write(stored.where(~ours), table, losing)
    return Upsert(tables.with_parts(kept, part), tables.rows_of(part), stored.where(ours))
