"""Streaming ingest of landed trip files into the month-partitioned batch table.

New files in the landing folder are read with an explicit schema, one or more
files per micro-batch. Files the ledger lists are skipped (a stream-static anti
join), rows are aligned to the batch schema with the micro-batch time as ingest
time, and the parquet file sink appends them partitioned by pickup month. The sink
commits each micro-batch in its own log and the checkpoint records which files
were read, so a stopped stream resumes where it stopped and no file is appended
twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.sources import ingest


def landed_stream(spark: SparkSession, landing: str, service: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed rows from the parquet files under ``landing`` (oldest files first)."""
    reader = spark.readStream.schema(schemas.SERVICES[service][0]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_ingest_stream(spark: SparkSession, landing: str, ledger: DataFrame, service: str, batch_path: str,
                        checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the ingest stream; returns the running query."""
    rows = ingest.pending_rows(landed_stream(spark, landing, service, files_per_batch), ledger.select("file_name"))
    aligned, _ = ingest.align_to_batch(rows, service, None)
    pickup = schemas.SERVICES[service][2]
    out = aligned.withColumn("yyyymm", F.date_format(pickup, "yyyyMM").cast("int"))
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("yyyymm").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(batch_path)


def run_ingest_stream(spark: SparkSession, landing: str, ledger: DataFrame, service: str, batch_path: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process all available landed files, stop, and return the batch table."""
    query = start_ingest_stream(spark, landing, ledger, service, batch_path, checkpoint, files_per_batch)
    query.awaitTermination()
    return spark.read.parquet(batch_path).select(*schemas.SERVICES[service][1].fieldNames())
