"""Live daily trips and revenue per pickup zone, in which re-sent trips replace their earlier version.

The latest version of every trip is kept beside the figures. A micro-batch brings versions that
are newer than the kept ones, or it changes nothing; the figures lose what these replace and
gain what they bring. So neither the order of files nor a repeated micro-batch matters. Versions
and figures are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.operators.incremental import upsert
from fareflow.plans import marts
from fareflow.session import broadcast_if_small
from fareflow.sources.snapshots import Snapshot, latest, month_partition

VERSIONS, FIGURES = "trip_versions", "daily_zone_figures"
TRIP = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]


def trip_versions(landed: DataFrame, service: str) -> DataFrame:
    """The version of each landed trip that counts: latest file, then greatest total and tip."""
    _, _, pickup, dropoff = schemas.SERVICES[service]
    rows = landed.withColumnsRenamed({pickup: "pickup_datetime", dropoff: "dropoff_datetime"})
    version = F.struct("source_file", "total_amount", "tip_amount")
    return rows.groupBy(*TRIP).agg(F.max(version).alias("version"))


def apply_batch(tables: Snapshot, landed: DataFrame, service: str) -> Snapshot:
    """A draft in which versions and figures include a batch of landed rows."""
    new = trip_versions(landed, service)
    if tables.has(VERSIONS):
        # Read from the landed rows: their versions would be worked out, and shuffled, once more.
        months = [r[0] for r in landed.select(month_partition(F.col(schemas.SERVICES[service][2]))).distinct().collect()]
        kept = tables.read(VERSIONS, months).select(*TRIP, F.col("version").alias("_kept"))
        new = new.join(kept, TRIP, "left").where(F.col("_kept").isNull() | (F.col("version") > F.col("_kept"))).drop("_kept")
    change = upsert(tables, VERSIONS, new, TRIP, "pickup_datetime")
    amount = F.coalesce(F.col("version.total_amount"), F.lit(0.0))
    figures = marts.Mart(lambda rows: rows, {"pickup_date": F.to_date("pickup_datetime"), "PULocationID": F.col("PULocationID")},
                         "num_trips", {"total_amount": amount})
    return marts.refresh(change.tables, change.added, change.removed, {FIGURES: figures})


def start_figures(stream: DataFrame, service: str, root: str, checkpoint: str, available_now: bool = True):
    """Keep the figures of a service's landed stream up to date in its own warehouse at ``root``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_batch(latest(batch.sparkSession, root), batch, service).publish()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def borough_figures(spark: SparkSession, roots: dict[str, str], zones: DataFrame) -> DataFrame:
    """Present figures by day, borough and service; zones without an entry in the lookup form a group with null."""
    figures = None
    for service, root in roots.items():
        tables = latest(spark, root)
        if tables.has(FIGURES):
            rows = tables.read(FIGURES).withColumn("service_type", F.lit(f"{service}_trip"))
            figures = rows if figures is None else figures.unionByName(rows)
    if figures is None:
        return spark.createDataFrame([], "pickup_date date, borough string, service_type string, num_trips long, total_amount double")
    places = broadcast_if_small(zones.select(F.col("locationid").alias("PULocationID"), "borough"))
    return figures.join(places, "PULocationID", "left").groupBy("pickup_date", "borough", "service_type").agg(
        F.sum("num_trips").alias("num_trips"), F.sum("total_amount").alias("total_amount"))
