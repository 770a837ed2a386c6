"""Streaming hourly pickup counts per pickup zone with a late-data cut-off.

A pickup after the end of the month in its file's name is a clock error: it is not counted and
does not move the cut-off. Any other row is dropped when, as its micro-batch arrives,
its pickup is older than the newest pickup of all earlier micro-batches minus the
delay; the rest are counted, each in its tumbling one-hour window; a window is emitted with its final count
in the micro-batch whose data moves the cut-off past the window's end.

Spark's built-in watermark filters late rows against the watermark of the batch
before the previous one, so a row one batch late would slip through. The rule is
therefore applied in ``foreachBatch``: each micro-batch reads the running maximum
of the earlier batches from a small progress table, filters, aggregates its rows
per (window, zone) in parallel, and writes its partial counts and its own maximum
to tables partitioned by batch id. Rewriting a batch's partition makes a re-run
after a restart idempotent; the stream checkpoint records which files each batch
read. The final count of a window is the sum of its partial counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.snapshots import children


def windowed_counts(rows: DataFrame, ts: str, zone: str) -> DataFrame:
    """Counts per one-hour window start and zone."""
    return (rows.groupBy(F.window(ts, "1 hour").start.alias("window_start"), F.col(zone))
            .agg(F.count(F.lit(1)).alias("total_trips")))


def without_clock_errors(rows: DataFrame, ts: str, file_name: str = "source_file") -> DataFrame:
    """Rows whose time is not after the month in their file's name; a name without one sets no limit."""
    month = F.regexp_extract(F.col(file_name), r"_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$", 1)
    end = F.add_months(F.to_date(F.concat(F.when(month != "", month), F.lit("-01"))), 1).cast("timestamp")
    return rows.where(F.coalesce(F.col(ts) < end, F.lit(True)))


def _max_before(spark: SparkSession, progress: str, batch_id: int) -> dt.datetime | None:
    if not children(spark, progress):
        return None
    return (spark.read.parquet(progress).where(F.col("batch_id") < batch_id)
            .agg(F.max("max_ts")).first()[0])


def start_hourly_counts(stream: DataFrame, sink: str, checkpoint: str, ts: str = "tpep_pickup_datetime",
                        zone: str = "PULocationID", delay: dt.timedelta = dt.timedelta(days=1),
                        available_now: bool = True):
    """Start the counting stream.

    Per micro-batch: partial counts go to ``sink``/counts (partitioned by batch id), the batch's newest pickup to ``sink``/progress, and the windows
    that the cut-off passes in this batch, with their final counts, to
    ``sink``/emitted. A window is emitted once: later rows for it are older than the
    cut-off and dropped. Every write replaces only the batch's own partitions.
    """
    counts_path, progress_path, emitted_path = f"{sink}/counts", f"{sink}/progress", f"{sink}/emitted"
    hour = dt.timedelta(hours=1)

    def overwrite(df: DataFrame, path: str, *partitions: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
         .parquet(path))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, without_clock_errors(batch, ts)
        newest = _max_before(spark, progress_path, batch_id)
        kept = batch if newest is None else batch.where(F.col(ts) >= F.lit(newest - delay))
        # One folder a batch; in time order, so that file statistics tell which windows a file has.
        counts = windowed_counts(kept, ts, zone).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite(counts.sort("window_start"), counts_path, "batch_id")
        batch_max = batch.agg(F.max(ts)).first()[0]
        overwrite(spark.createDataFrame([(batch_max, batch_id)], "max_ts timestamp, batch_id long"),
                  progress_path, "batch_id")
        if batch_max is None:
            return
        newest_after = batch_max if newest is None else max(newest, batch_max)
        cut_new = newest_after - delay
        cut_old = None if newest is None else newest - delay
        if cut_old is not None and cut_new <= cut_old:
            return
        # Windows whose end passed the cut-off in this batch: end in (cut_old, cut_new].
        last_start = cut_new - hour
        first_start = None if cut_old is None else cut_old - hour
        closing = spark.read.parquet(counts_path).where(
            (F.col("window_start") <= F.lit(last_start)) & (F.col("batch_id") <= batch_id))
        if first_start is not None:
            closing = closing.where(F.col("window_start") > F.lit(first_start))
        emitted = (closing.groupBy("window_start", zone).agg(F.sum("total_trips").cast("long").alias("total_trips"))
                   .withColumn("batch_id", F.lit(batch_id).cast("long")))
        overwrite(emitted, emitted_path, "batch_id")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted_windows(spark: SparkSession, sink: str, zone: str = "PULocationID") -> DataFrame:
    """Windows emitted so far (closed by the cut-off), each with its final count."""
    return spark.read.parquet(f"{sink}/emitted").select("window_start", zone, "total_trips", "batch_id")


def final_counts(spark: SparkSession, sink: str, zone: str = "PULocationID") -> DataFrame:
    """Count per (window_start, zone) over all committed micro-batches (closed and open windows)."""
    return (spark.read.parquet(f"{sink}/counts").groupBy("window_start", zone)
            .agg(F.sum("total_trips").cast("long").alias("total_trips")))


def watermark_counts(stream: DataFrame, ts: str = "tpep_pickup_datetime", zone: str = "PULocationID",
                     delay: str = "1 day") -> DataFrame:
    """The same counts with Spark's own watermark (late rows checked one batch later).

    Suits sinks that take windows as the watermark closes them (append mode).
    """
    return (stream.withWatermark(ts, delay).groupBy(F.window(ts, "1 hour"), F.col(zone))
            .agg(F.count(F.lit(1)).alias("total_trips"))
            .select(F.col("window.start").alias("window_start"), zone, "total_trips"))
