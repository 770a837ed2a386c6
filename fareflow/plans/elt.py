"""Monthly ELT: ingest pending files, stage and unify incrementally, bring the marts up to date.

The tables of one deployment live under a warehouse folder. A run is set-based: every pending
monthly file in the requested range is handled by the same jobs at once, never one month per
loop iteration.

1. Batch rows of pending files are appended, and the files are added to the ledger.
2. Staging takes batch rows newer than the staging table's ingest watermark and applies them by
   delete+insert on (pickup_datetime, dropoff_location_id).
3. Unified trips take staged rows newer than their load watermark and apply them by
   delete+insert on (pickup_datetime, dropoff_location_id, service_type).
4. The three marts follow from the trips that steps 3 added and replaced.

Each step turns a state of the tables into a draft of the next one. The last draft is published
at once, so readers never see some tables ahead of others, and a stopped run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.operators.incremental import Upsert, newer_than, replace_files, upsert, watermark
from fareflow.plans import marts, trips
from fareflow.session import run_folder, timestamp_literal
from fareflow.sources import ingest
from fareflow.sources.snapshots import Snapshot, latest
from fareflow.sources.tables import read_landed, read_ledger, read_zones

STAGING_KEYS = ["pickup_datetime", "dropoff_location_id"]
UNIFIED_KEYS = ["pickup_datetime", "dropoff_location_id", "service_type"]
SERVICES = ("yellow", "green")
UNIFIED = "stg_all_trips"


def staged_table(service: str) -> str:
    return f"stg_{service}_trips"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def file_month(file_name) -> F.Column:
    """'yyyy-MM' part of a monthly file name such as 'yellow_tripdata_2025-01.parquet'."""
    return F.regexp_extract(file_name, r"(\d{4}-\d{2})", 1)


def with_ledger(tables: Snapshot, ledger: DataFrame) -> Snapshot:
    """Start the warehouse ledger from an existing ledger of loaded files."""
    return tables.with_parts(tables.write(ledger.select(*schemas.LEDGER.fieldNames()), ingest.LEDGER, None))


def ingest_files(tables: Snapshot, landed: DataFrame, service: str, run_time: dt.datetime,
                 first_month: str | None = None, last_month: str | None = None) -> ingest.IngestResult:
    """Append every pending landed file of ``service`` (optionally within a month range).

    Staging takes up what is newer than its last load, so new files need a later run time.
    """
    month = file_month(F.col("source_file"))
    if first_month:
        landed = landed.where(month >= first_month)
    if last_month:
        landed = landed.where(month <= last_month)
    result = ingest.ingest_pending_files(tables, landed, service, run_time)
    mark = _watermark(tables, staged_table(service), "ingest_time")
    if run_time <= mark and not result.appended.isEmpty():
        raise ValueError(f"run time {run_time} is not after the last load of {service} trips ({mark}); the new files would never be staged")
    return result


def _watermark(tables: Snapshot, table: str, column: str) -> dt.datetime:
    return watermark(tables.read(table) if tables.has(table) else None, column)


def stage_increment(tables: Snapshot, service: str, run_time: dt.datetime) -> Upsert:
    """Apply batch rows newer than the staging watermark to the staging table."""
    fresh = newer_than(ingest.read_batch(tables, service), "ingest_time", _watermark(tables, staged_table(service), "ingest_time"))
    staged = trips.stage_batch(fresh, service, timestamp_literal(run_time))
    return upsert(tables, staged_table(service), staged, STAGING_KEYS, "pickup_datetime", gather=False)


def unify_increment(tables: Snapshot, zones: DataFrame, run_time: dt.datetime) -> Upsert:
    """Apply staged rows newer than the unified load watermark to the unified table."""
    cols = {"green": trips.STAGED_GREEN_COLUMNS, "yellow": trips.STAGED_YELLOW_COLUMNS}
    mark = _watermark(tables, UNIFIED, "dbt_loaded_at")
    staged = {s: newer_than(tables.read(staged_table(s)).select(*cols[s]), "dbt_loaded_at", mark) for s in SERVICES}
    unified = trips.unify(staged["green"], staged["yellow"], zones).withColumn("dbt_loaded_at", timestamp_literal(run_time))
    return upsert(tables, UNIFIED, unified, UNIFIED_KEYS, "pickup_datetime", gather=False)


def catch_up(tables: Snapshot, landed: dict[str, DataFrame], zones: DataFrame, first_month: str | None = None,
             last_month: str | None = None, run_time: dt.datetime | None = None) -> Snapshot:
    """One catch-up run over a month range; publishes and returns the new state of all tables."""
    run_time = run_time or now_utc()
    for service in SERVICES:
        tables = ingest_files(tables, landed[service], service, run_time, first_month, last_month).tables
        tables = stage_increment(tables, service, run_time).tables
    change = unify_increment(tables, zones, run_time)
    return marts.refresh(change.tables, change.added, change.removed).publish()


def reload_files(tables: Snapshot, corrected: dict[str, DataFrame], files: list[str], zones: DataFrame,
                 run_time: dt.datetime | None = None) -> Snapshot:
    """Replace what came from ``files`` by the rows that their publisher has issued in their place.

    ``corrected`` has the new landed rows by service. The file name alone decides: late pickups
    of the month before go too, and rows of other files stay even where trip keys are equal.
    Batch, staging and unified tables and the marts change together; publishes and returns the
    new state. Running it again with the same rows changes nothing.
    """
    run_time = run_time or now_utc()
    staged = {}
    for service in SERVICES:
        aligned, _ = ingest.align_to_batch(corrected[service], service, run_time)
        batch = replace_files(tables, ingest.batch_table(service), files, aligned, schemas.SERVICES[service][2])
        rows = trips.stage_batch(batch.added, service, timestamp_literal(run_time))
        change = replace_files(batch.tables, staged_table(service), files, rows, "pickup_datetime")
        listed = change.tables.write(ingest.ledger_entries(batch.added, service), ingest.LEDGER)
        tables, staged[service] = change.tables.with_parts(listed), change.added.select(*rows.columns)
    unified = trips.unify(staged["green"], staged["yellow"], zones).withColumn("dbt_loaded_at", timestamp_literal(run_time))
    change = replace_files(tables, UNIFIED, files, unified, "pickup_datetime")
    return marts.refresh(change.tables, change.added, change.removed).publish()


# ---------------------------------------------------------------- jobs over a folder of tables


def _ingest_job(spark: SparkSession, data_dir: str, service: str, run_time) -> DataFrame:
    tables = with_ledger(latest(spark, run_folder(spark, f"ingest_{service}")), read_ledger(spark, data_dir))
    result = ingest_files(tables, read_landed(spark, data_dir, service), service, run_time or now_utc())
    return ingest.read_batch(result.tables.publish(), service)


def ingest_yellow_trip_files(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Load every pending yellow file once into the batch table; returns the loaded rows."""
    return _ingest_job(spark, data_dir, "yellow", run_time)


def ingest_green_trip_files(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Load every pending green file once into the batch table; returns the loaded rows."""
    return _ingest_job(spark, data_dir, "green", run_time)


def resume_report(landed: dict[str, DataFrame], ledger_before: DataFrame, appended: DataFrame) -> DataFrame:
    """Per file name: service, whether the ledger held it, landed rows, rows that the run appended."""
    counts = None
    for service, df in landed.items():
        c = df.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("landed_rows"))
        counts = c if counts is None else counts.unionByName(c)
    listed = ledger_before.select("file_name").distinct().withColumn("in_ledger", F.lit(True))
    report = counts.join(listed, "file_name", "full").join(appended, "file_name", "left")
    return report.select(
        "file_name", ingest.dataset_type_of(F.col("file_name")).alias("dataset_type"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("loaded_now"))


def resume_ingest_after_stop(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Restart the ingest of both services from the ledger a stopped run left; report per file."""
    ledger_before = read_ledger(spark, data_dir)
    tables = with_ledger(latest(spark, run_folder(spark, "resume_ingest")), ledger_before)
    landed = {s: read_landed(spark, data_dir, s) for s in SERVICES}
    appended = []
    for service, rows in landed.items():
        result = ingest_files(tables, rows, service, run_time or now_utc())
        tables, appended = result.tables, [*appended, result.appended]
    tables.publish()
    return resume_report(landed, ledger_before, appended[0].unionByName(appended[1]))


def monthly_catch_up(spark: SparkSession, root: str, data_dir: str, first_month: str, last_month: str,
                     run_time=None) -> DataFrame:
    """Catch-up run over the landed tables of ``data_dir`` into the warehouse at ``root``; returns the daily mart."""
    landed = {s: read_landed(spark, data_dir, s) for s in SERVICES}
    tables = catch_up(latest(spark, root), landed, read_zones(spark, data_dir), first_month, last_month, run_time)
    return marts.read(tables, "mart_daily_taxi_performance")


# ---------------------------------------------------------------- equivalent SQL (DuckDB), used to check the jobs

RESUME_REPORT_SQL = """
WITH landed AS (
  SELECT source_file AS file_name, COUNT(*) AS landed_rows FROM yellow_tripdata GROUP BY 1
  UNION ALL
  SELECT source_file, COUNT(*) FROM green_tripdata GROUP BY 1),
listed AS (SELECT DISTINCT file_name FROM ingest_ledger),
files AS (SELECT file_name FROM landed UNION SELECT file_name FROM listed)
SELECT f.file_name, split_part(f.file_name, '_', 1) AS dataset_type,
       l.file_name IS NOT NULL AS in_ledger, CAST(coalesce(d.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(CASE WHEN l.file_name IS NULL THEN coalesce(d.landed_rows, 0) ELSE 0 END AS BIGINT) AS loaded_now
FROM files f LEFT JOIN listed l ON f.file_name = l.file_name LEFT JOIN landed d ON f.file_name = d.file_name
"""
