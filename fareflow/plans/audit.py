"""Audits of what monthly loads did, and days on which demand broke from its habit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions.calendar import whole_seconds
from fareflow.operators.compare import changed_parts, row_changes
from fareflow.plans import demand as D
from fareflow.session import run_folder, write_table
from fareflow.sources.tables import read_landed

#: A day is judged by the same weekday of so many weeks before, and stands out from so many deviations on.
WEEKS, OUTLIER = 8, 3


def republished_files(stored: DataFrame, published: DataFrame, folder: str) -> DataFrame:
    """Monthly files (source_file) that differ between the stored and the published rows of a service.

    The removed and added rows are written to ``folder``, each as often as it was removed or added.
    """
    parts = ["source_file"]
    changed = write_table(changed_parts(stored, published, parts), f"{folder}/files")
    rows = row_changes(stored, published, changed, parts)
    again = F.explode(F.sequence(F.lit(1), F.abs("difference")))
    change = F.when(F.col("difference") < 0, "removed").otherwise("added").alias("change")
    rows = write_table(rows.select(*stored.columns, change, again.alias("_copy")).drop("_copy"), f"{folder}/rows")
    counts = rows.groupBy("source_file").agg(F.count_if(F.col("change") == "removed").alias("removed_rows"),
                                             F.count_if(F.col("change") == "added").alias("added_rows"))
    return changed.join(counts, "source_file").select(F.col("source_file").alias("file_name"), "stored_rows", "published_rows",
                                                      "removed_rows", "added_rows")


def replaced_trips(landed: DataFrame, service: str) -> DataFrame:
    """What became of each landed row when the files were staged one after another.

    A later file replaces all rows with its pickup times and dropoff zones. A row is ``kept``,
    ``corrected`` (a later file holds the same trip) or ``lost``: a different trip took its place.
    """
    _, _, pickup, dropoff = schemas.SERVICES[service]
    rows = landed.withColumn("_pickup", whole_seconds(F.col(pickup))).withColumn("_dropoff", whole_seconds(F.col(dropoff)))
    last = lambda *keys: F.max("source_file").over(Window.partitionBy("_pickup", "DOLocationID", *keys))
    fate = (F.when(last() == F.col("source_file"), "kept")
            .when(last("VendorID", "_dropoff", "PULocationID") > F.col("source_file"), "corrected").otherwise("lost"))
    return rows.withColumn("fate", fate).withColumn("month", F.to_date(F.trunc("_pickup", "month"))).drop("_pickup", "_dropoff")


def incremental_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips kept, corrected and lost by the month-by-month load; the lost ones are written out in full."""
    folder, out = run_folder(spark, "load_audit"), None
    for service in ("yellow", "green"):
        rows = replaced_trips(read_landed(spark, data_dir, service), service)
        write_table(rows.where("fate = 'lost'"), f"{folder}/lost_{service}")
        is_ = lambda fate: F.col("fate") == fate
        sums = rows.groupBy(F.lit(f"{service}_trip").alias("service_type"), "month").agg(
            F.count("*").alias("landed_rows"), *(F.count_if(is_(fate)).alias(f"{fate}_rows") for fate in ("kept", "corrected", "lost")),
            F.coalesce(F.sum(F.when(is_("lost"), F.col("total_amount"))), F.lit(0.0)).alias("lost_amount"))
        out = sums if out is None else out.unionByName(sums)
    return out


def unusual_days(mart: DataFrame, end_date: str = D.END_DATE) -> DataFrame:
    """Days of a group whose trips lie far from those of the same weekday in the weeks before.

    Days without trips count as 0 from a group's first day on. The comparison is made in whole
    numbers, so a score of exactly OUTLIER counts. Later days change no earlier row.
    """
    days = mart.groupBy("pickup_date", *D.GROUP_KEYS).agg(F.sum("total_trips").alias("total_trips"))
    span = F.sequence(F.min("pickup_date"), F.lit(end_date).cast("date"))
    empty = days.groupBy(*D.GROUP_KEYS).agg(span.alias("_days")).select(
        F.explode("_days").alias("pickup_date"), *D.GROUP_KEYS, F.lit(0).cast("long").alias("total_trips"))
    days = days.unionByName(empty).groupBy("pickup_date", *D.GROUP_KEYS).agg(F.sum("total_trips").alias("total_trips"))
    in_turn = Window.partitionBy(*D.GROUP_KEYS).orderBy("pickup_date")
    past = F.array(*(F.lag("total_trips", 7 * week).over(in_turn) for week in range(1, WEEKS + 1)))
    judged = days.withColumn("_past", past).where(F.col("_past")[WEEKS - 1].isNotNull())
    total = F.aggregate("_past", F.lit(0).cast("long"), lambda a, x: a + x)
    squares = F.aggregate("_past", F.lit(0).cast("long"), lambda a, x: a + x * x)
    # WEEKS * (WEEKS - 1) times the variance; a spread below 1 counts as 1.
    judged = judged.withColumn("_sum", total).withColumn("_spread", F.greatest(WEEKS * squares - total * total, F.lit(WEEKS * (WEEKS - 1))))
    off = WEEKS * F.col("total_trips") - F.col("_sum")
    far = off * off * (WEEKS - 1) >= OUTLIER * OUTLIER * WEEKS * F.col("_spread")
    return judged.where(far).select("pickup_date", *D.GROUP_KEYS, "total_trips", (F.col("_sum") / WEEKS).alias("expected_trips"),
                                    (off / WEEKS / F.sqrt(F.col("_spread") / (WEEKS * (WEEKS - 1)))).alias("score"))


def demand_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a group's demand broke from its usual level for that weekday."""
    days = F.col("pickup_date").between(F.lit(D.START_DATE).cast("date"), F.lit(D.END_DATE).cast("date"))
    return unusual_days(D.demand_mart_of(spark, data_dir).where(days))


# ---------------------------------------------------------------- equivalent SQL (DuckDB), used to check the jobs

LOAD_AUDIT_SQL = """
WITH landed AS (
  SELECT 'yellow_trip' AS service_type, VendorID AS vendor, date_trunc('second', tpep_pickup_datetime) AS pickup,
         date_trunc('second', tpep_dropoff_datetime) AS dropoff, PULocationID AS pu, DOLocationID AS dropoff_zone, total_amount, source_file
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green_trip', VendorID, date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime),
         PULocationID, DOLocationID, total_amount, source_file
  FROM green_tripdata),
last AS (
  SELECT *, max(source_file) OVER (PARTITION BY service_type, pickup, dropoff_zone) AS last_of_key,
         max(source_file) OVER (PARTITION BY service_type, pickup, dropoff_zone, vendor, dropoff, pu) AS last_of_trip
  FROM landed),
fates AS (
  SELECT *, CASE WHEN last_of_key = source_file THEN 'kept' WHEN last_of_trip > source_file THEN 'corrected' ELSE 'lost' END AS fate
  FROM last)
SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS month, COUNT(*) AS landed_rows,
       COUNT(*) FILTER (fate = 'kept') AS kept_rows, COUNT(*) FILTER (fate = 'corrected') AS corrected_rows,
       COUNT(*) FILTER (fate = 'lost') AS lost_rows, coalesce(SUM(total_amount) FILTER (fate = 'lost'), 0) AS lost_amount
FROM fates GROUP BY 1, 2
"""

UNUSUAL_DAYS_SQL = "WITH " + D.DEMAND_MART_CTE_SQL + f""",
days AS (
  SELECT pickup_date, pickup_zone, pickup_borough, service_type, SUM(total_trips) AS trips FROM mart
  WHERE pickup_date BETWEEN DATE '{D.START_DATE}' AND DATE '{D.END_DATE}' GROUP BY ALL),
grid AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(pickup_date) AS TIMESTAMP), TIMESTAMP '{D.END_DATE}', INTERVAL 1 DAY)) AS DATE) AS pickup_date,
         pickup_zone, pickup_borough, service_type, 0 AS trips
  FROM days GROUP BY pickup_zone, pickup_borough, service_type),
dense AS (
  SELECT pickup_date, pickup_zone, pickup_borough, service_type, CAST(SUM(trips) AS BIGINT) AS total_trips
  FROM (SELECT * FROM days UNION ALL SELECT * FROM grid) GROUP BY ALL),
past AS (
  SELECT d.*, list(p.total_trips) AS values FROM dense d JOIN dense p
    ON p.pickup_zone IS NOT DISTINCT FROM d.pickup_zone AND p.pickup_borough IS NOT DISTINCT FROM d.pickup_borough
   AND p.service_type = d.service_type AND p.pickup_date IN (d.pickup_date - 7, d.pickup_date - 14, d.pickup_date - 21, d.pickup_date - 28,
                                                             d.pickup_date - 35, d.pickup_date - 42, d.pickup_date - 49, d.pickup_date - 56)
  GROUP BY ALL),
scored AS (
  SELECT *, list_avg(values) AS expected_trips, (total_trips - list_avg(values)) / greatest(list_stddev_samp(values), 1) AS score
  FROM past WHERE len(values) = {WEEKS})
SELECT pickup_date, pickup_zone, pickup_borough, service_type, total_trips, expected_trips, score
FROM scored WHERE abs(score) >= {OUTLIER} - 1e-9
"""
