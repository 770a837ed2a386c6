"""Ingest landed monthly trip files once each into typed batch tables.

A landed file is identified by its ``source_file`` name. A file is pending when the
ledger of loaded files does not list that exact name. Pending rows are aligned to
the batch schema (cast, timestamps cut to whole seconds, absent columns as typed
nulls, extra columns dropped), stamped with the file name and the run time and
appended to a batch table partitioned by pickup month ``yyyymm``. The rows and the ledger
entries of a run become visible together, so a stopped run is resumed by simply
running again: no file is ever loaded in part, or twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow import schemas
from fareflow.functions.calendar import whole_seconds
from fareflow.session import broadcast_if_small, timestamp_literal
from fareflow.sources.snapshots import PARTITION, Snapshot, month_partition

log = logging.getLogger(__name__)

#: Ledger files are one row per monthly file; far below this bound.
LEDGER_BROADCAST_ROWS = 1_000_000


@dataclass
class Alignment:
    """Columns the landed frame lacked (filled with nulls) and had extra (dropped)."""

    missing: list[str] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)


def run_time_literal(run_time: dt.datetime | str | None) -> Column:
    """A fixed run timestamp, or the query start time when none is given."""
    if run_time is None:
        return F.current_timestamp()
    return timestamp_literal(run_time)


def align_to_batch(landed: DataFrame, service: str, run_time=None, keep: list[str] | None = None) -> tuple[DataFrame, Alignment]:
    """Project landed rows onto the batch schema of ``service``.

    Names match case-insensitively. ``file_name`` comes from ``source_file`` and
    ``ingest_time`` is the run time. The columns in ``keep`` follow unchanged.
    """
    batch = schemas.SERVICES[service][1]
    by_lower = {c.lower(): c for c in landed.columns}
    lineage = {"file_name", "ingest_time"}
    cols, report = [], Alignment()
    for fld in batch.fields:
        if fld.name == "file_name":
            cols.append(F.col(by_lower["source_file"]).cast("string").alias("file_name"))
            continue
        if fld.name == "ingest_time":
            cols.append(run_time_literal(run_time).alias("ingest_time"))
            continue
        src = by_lower.get(fld.name.lower())
        if src is None:
            report.missing.append(fld.name)
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
            continue
        value = F.col(src)
        if isinstance(fld.dataType, T.TimestampType):
            value = whole_seconds(value.cast("timestamp"))
        cols.append(value.cast(fld.dataType).alias(fld.name))
    wanted = {f.name.lower() for f in batch.fields} | {"source_file"}
    report.dropped = [c for c in landed.columns if c.lower() not in wanted and c.lower() not in lineage]
    return landed.select(*cols, *(keep or [])), report


def pending_rows(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed rows whose ``source_file`` the ledger does not list (exact match)."""
    loaded = broadcast_if_small(ledger.select(F.col("file_name").alias("source_file")).distinct(),
                                LEDGER_BROADCAST_ROWS)
    return landed.join(loaded, "source_file", "left_anti")


def ledger_entries(batch: DataFrame, service: str) -> DataFrame:
    """Ledger rows for the files in ``batch``: file_name, dataset_type, ingest_time."""
    return (batch.groupBy("file_name").agg(F.max("ingest_time").alias("ingest_time"))
            .select("file_name", F.lit(service).alias("dataset_type"), "ingest_time"))


def dataset_type_of(file_name: Column) -> Column:
    """Text before the first '_' of a monthly file name."""
    return F.substring_index(file_name, "_", 1)


#: Table of the files that have been loaded.
LEDGER = "ingest_ledger"


def batch_table(service: str) -> str:
    return f"{service}_tripdata_batch"


def read_ledger_table(tables: Snapshot) -> DataFrame:
    """Ledger of a warehouse; without rows as long as nothing has been loaded."""
    return tables.read(LEDGER) if tables.has(LEDGER) else tables.spark.createDataFrame([], schemas.LEDGER)


@dataclass
class IngestResult:
    """A draft of the tables after an ingest, and the rows that it appended by file_name."""

    tables: Snapshot
    alignment: Alignment
    appended: DataFrame
    #: Rows written, and how many of them fail each of ``row_checks``.
    checks: dict[str, int]


def row_checks(service: str) -> dict[str, Column]:
    """Conditions that batch rows should meet; a null is no failure."""
    _, _, pickup, dropoff = schemas.SERVICES[service]
    return {"ends_before_start": F.col(dropoff) >= F.col(pickup), "negative_total": F.col("total_amount") >= 0,
            "no_distance": F.col("trip_distance") > 0, "unknown_zone": F.col("PULocationID").between(1, 265)}


def append_batch(tables: Snapshot, aligned: DataFrame, service: str, files: DataFrame | None = None) -> tuple[Snapshot, DataFrame]:
    """Add batch rows and the ledger entries of their files; returns the draft and the stored rows.

    ``files`` has the ledger entries where not every loaded file need have a row.

    Rows are sorted inside each task by month, pickup time and dropoff zone, so row-group
    statistics on pickup time stay tight; no shuffle is needed to do so.
    """
    pickup = schemas.SERVICES[service][2]
    placed = aligned.withColumn(PARTITION, month_partition(F.col(pickup)))
    part = tables.write(placed.sortWithinPartitions(PARTITION, pickup, "DOLocationID"), batch_table(service), gather=False)
    stored = tables.rows_of(part)
    listed = tables.write(ledger_entries(stored, service) if files is None else files, LEDGER)
    return tables.with_parts(part, listed), stored


def ingest_pending_files(tables: Snapshot, landed: DataFrame, service: str, run_time: dt.datetime) -> IngestResult:
    """Load every landed file of ``service`` that the ledger lacks, and list it there.

    The row checks are counted while the rows are written, not in a scan of their own.
    """
    aligned, report = align_to_batch(pending_rows(landed, read_ledger_table(tables)), service, run_time)
    if report.missing or report.dropped:
        log.warning("%s files: columns filled with nulls: %s; dropped: %s", service, report.missing, report.dropped)
    seen = Observation(f"{service} ingest")
    failures = (F.count_if(~check).alias(name) for name, check in row_checks(service).items())
    tables, stored = append_batch(tables, aligned.observe(seen, F.count(F.lit(1)).alias("rows"), *failures), service)
    return IngestResult(tables, report, stored.groupBy("file_name").agg(F.count("*").alias("rows")), seen.get)


def read_batch(tables: Snapshot, service: str) -> DataFrame:
    """Batch table rows in batch column order (the partition column is left out)."""
    batch = schemas.SERVICES[service][1]
    if not tables.has(batch_table(service)):
        return tables.spark.createDataFrame([], batch)
    return tables.read(batch_table(service)).select(*batch.fieldNames())
