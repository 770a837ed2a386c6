"""Streaming staging: each micro-batch applied to the staged table by delete+insert.

A micro-batch of landed rows is aligned, staged and applied with the same
delete+insert as the batch upsert, and each one publishes a new state of the table. Delete+insert of one batch is
idempotent: applying it again removes the rows it inserted and inserts them
again, so re-running a committed micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.incremental import upsert
from fareflow.plans import trips
from fareflow.sources import ingest
from fareflow.sources.snapshots import latest
from fareflow.streaming.ingest import landed_stream

STAGING_KEYS = ["pickup_datetime", "dropoff_location_id"]


def start_upsert_stream(spark: SparkSession, landing: str, ledger: DataFrame, service: str, root: str, table: str,
                        checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Apply every pending landed file to a staged table of the warehouse at ``root``, one micro-batch at a time."""
    rows = ingest.pending_rows(landed_stream(spark, landing, service, files_per_batch), ledger.select("file_name"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        aligned, _ = ingest.align_to_batch(batch, service, None)
        staged = trips.stage_batch(aligned, service, F.col("ingest_time"))
        upsert(latest(batch.sparkSession, root), table, staged, STAGING_KEYS, "pickup_datetime").tables.publish()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
