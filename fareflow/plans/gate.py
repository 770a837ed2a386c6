"""Monthly loads behind a quality gate: invalid trips are set aside, files with many of them held back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.operators.incremental import replace_files
from fareflow.plans import elt
from fareflow.plans.toolkit import valid_trip_conditions
from fareflow.session import broadcast_if_small, cut_lineage, run_folder
from fareflow.sources import ingest
from fareflow.sources.snapshots import Snapshot, latest
from fareflow.sources.tables import read_landed, read_ledger

MAX_INVALID_SHARE = 0.1
CONDITIONS = ("distance", "fare", "passengers", "duration")


def quarantine_table(service: str) -> str:
    return f"{service}_quarantine"


def load_through_gate(tables: Snapshot, landed: DataFrame, service: str, run_time: dt.datetime,
                      max_invalid_share: float = MAX_INVALID_SHARE) -> tuple[Snapshot, DataFrame]:
    """Load pending files of ``service`` whose share of invalid trips is low enough.

    A trip is invalid if one of the conditions of a valid trip is false; a missing value is no
    fault. Invalid trips go to a quarantine table with the conditions that they fail, once each
    even if their file comes again. A held file adds nothing to the batch table and stays
    pending. Returns a draft of the tables and a report with a row for each pending file.
    """
    conditions = valid_trip_conditions(*schemas.SERVICES[service][2:])
    failed = F.array_compact(F.array(*(F.when(~conditions[name], name) for name in CONDITIONS)))
    rows = ingest.pending_rows(landed, ingest.read_ledger_table(tables)).withColumn("failed", failed)
    faulty = F.size("failed") > 0
    counts = rows.groupBy("source_file").agg(
        F.count("*").alias("rows_read"), *(F.count_if(F.array_contains("failed", name)).alias(f"failed_{name}") for name in CONDITIONS),
        F.count_if(faulty).alias("rows_invalid"))
    held = F.col("rows_invalid") / F.col("rows_read") > max_invalid_share
    report = cut_lineage(counts.select(  # one row for each file
        F.col("source_file").alias("file_name"), F.when(held, "held").otherwise("loaded").alias("status"), "rows_read",
        *(f"failed_{name}" for name in CONDITIONS), "rows_invalid",
        F.when(held, 0).otherwise(F.col("rows_read") - F.col("rows_invalid")).cast("long").alias("rows_loaded")))
    loaded = report.where("status = 'loaded'").select(F.col("file_name").alias("source_file"))
    good, _ = ingest.align_to_batch(rows.where(~faulty).join(broadcast_if_small(loaded), "source_file", "left_semi").drop("failed"), service, run_time)
    bad, _ = ingest.align_to_batch(rows.where(faulty), service, run_time, keep=["failed"])
    files = loaded.select(F.col("source_file").alias("file_name"), F.lit(service).alias("dataset_type"), ingest.run_time_literal(run_time).alias("ingest_time"))
    tables, _ = ingest.append_batch(tables, good, service, files)
    names = [r["file_name"] for r in report.select("file_name").collect()]
    tables = replace_files(tables, quarantine_table(service), names, bad, schemas.SERVICES[service][2]).tables
    return tables, report


def load_months_with_quality_gate(spark: SparkSession, data_dir: str, max_invalid_share: float = MAX_INVALID_SHARE) -> DataFrame:
    """Load the pending files of both services through the gate; returns the report."""
    tables = elt.with_ledger(latest(spark, run_folder(spark, "quality_gate")), read_ledger(spark, data_dir))
    reports = []
    for service in elt.SERVICES:
        tables, report = load_through_gate(tables, read_landed(spark, data_dir, service), service, elt.now_utc(), max_invalid_share)
        reports.append(report)
    tables.publish()
    return reports[0].unionByName(reports[1])


# ---------------------------------------------------------------- equivalent SQL (DuckDB), used to check the job

QUALITY_GATE_SQL = f"""
WITH landed AS (
  SELECT source_file, trip_distance, fare_amount, passenger_count,
         date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) AS seconds
  FROM yellow_tripdata
  UNION ALL
  SELECT source_file, trip_distance, fare_amount, passenger_count,
         date_diff('second', date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime))
  FROM green_tripdata),
files AS (
  SELECT source_file AS file_name, COUNT(*) AS rows_read, COUNT(*) FILTER (trip_distance <= 0) AS failed_distance,
         COUNT(*) FILTER (fare_amount <= 0) AS failed_fare, COUNT(*) FILTER (passenger_count <= 0) AS failed_passengers,
         COUNT(*) FILTER (seconds <= 60) AS failed_duration,
         COUNT(*) FILTER (coalesce(trip_distance <= 0, false) OR coalesce(fare_amount <= 0, false)
                          OR coalesce(passenger_count <= 0, false) OR seconds <= 60) AS rows_invalid
  FROM landed WHERE source_file NOT IN (SELECT file_name FROM ingest_ledger) GROUP BY 1)
SELECT *, CASE WHEN rows_invalid / rows_read > {MAX_INVALID_SHARE} THEN 'held' ELSE 'loaded' END AS status,
       CASE WHEN rows_invalid / rows_read > {MAX_INVALID_SHARE} THEN 0 ELSE rows_read - rows_invalid END AS rows_loaded
FROM files
"""
