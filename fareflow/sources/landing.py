"""Monthly trip files in landing folders: found by name, loaded once each, reported one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources import ingest
from fareflow.sources.snapshots import Snapshot, children
from fareflow.sources.tables import ensure_utc, monthly_file_name, months_between, require_columns

#: What every trip file must have, whatever else its publisher adds or leaves out.
REQUIRED = {"yellow": ["tpep_pickup_datetime", "PULocationID"], "green": ["lpep_pickup_datetime", "PULocationID"]}
#: Table of the columns that each loaded file lacked or had too many.
FILE_COLUMNS = "ingest_file_columns"
REPORT_SCHEMA = "dataset_type string, month string, file_name string, status string"


def read_files(spark: SparkSession, folder: str, service: str, names: list[str]) -> list[tuple[list[str], DataFrame]]:
    """Landed rows of monthly files, with their file name as ``source_file``.

    Publishers add columns and change types over the years. Each file is read with its own
    columns; files with the same ones are read together, and listed with their rows.
    """
    alike = defaultdict(list)
    for name in names:
        alike[spark.read.parquet(f"{folder}/{name}").schema.json()].append(name)
    name_in_path = F.regexp_extract("_metadata.file_path", r"([^/]+_tripdata_[0-9]{4}-[0-9]{2}\.parquet)", 1)
    return [(same, require_columns(spark.read.parquet(*(f"{folder}/{name}" for name in same)), REQUIRED[service])
             .select("*", name_in_path.alias("source_file"))) for same in alike.values()]


def ingest_folders(tables: Snapshot, folders: dict[str, str], first_month: str, last_month: str,
                   run_time: dt.datetime) -> tuple[Snapshot, DataFrame]:
    """Load the monthly files of a range from a folder for each service, once each.

    Returns a draft of the tables and a report with one row for each service and expected
    month: skipped (the ledger lists the file), missing, or loaded with its number of rows.
    A missing file stops no other.
    """
    spark = tables.spark
    ensure_utc(spark)
    months = months_between(first_month, last_month)
    expected = {monthly_file_name(service, month): (service, month) for service in folders for month in months}
    ledger = ingest.read_ledger_table(tables).where(F.col("file_name").isin(list(expected)))
    listed = {r["file_name"] for r in ledger.select("file_name").distinct().collect()}
    report, loaded, columns = [], [], []
    for service, folder in folders.items():
        there = set(children(spark, folder))
        status = {name: "skipped" if name in listed else "loaded" if name in there else "missing"
                  for name, (of, _) in expected.items() if of == service}
        report += [(*expected[name], name, state) for name, state in status.items()]
        batch = None
        for names, rows in read_files(spark, folder, service, [n for n, state in status.items() if state == "loaded"]):
            aligned, found = ingest.align_to_batch(rows, service, run_time)
            columns += [(name, found.missing, found.dropped) for name in names]
            batch = aligned if batch is None else batch.unionByName(aligned)
        if batch is not None:
            tables, stored = ingest.append_batch(tables, batch, service)
            loaded.append(stored.groupBy("file_name").agg(F.count("*").alias("rows")))
    if columns:
        rows = spark.createDataFrame(columns, "file_name string, missing array<string>, dropped array<string>")
        tables = tables.with_parts(tables.write(rows, FILE_COLUMNS))
    out = spark.createDataFrame(report, REPORT_SCHEMA)
    counts = loaded[0] if loaded else spark.createDataFrame([], "file_name string, rows long")
    for more in loaded[1:]:
        counts = counts.union(more)
    return tables, out.join(counts, "file_name", "left").select(
        "dataset_type", "month", "file_name", "status", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_loaded"))
