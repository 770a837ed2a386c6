"""Different routes driven in any range of months, from a small summary of each month.

A month is summarised by its number of trips and a sketch of its routes. Sketches of several
months merge into that of the whole range, in which a route of many months counts once, so a
range needs no trip to be read again and a new month needs none of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.plans.trips import UNIFIED_TRIPS_CTE_SQL, travelled, unified_trips_of
from fareflow.session import run_folder
from fareflow.sources.snapshots import PARTITION, Snapshot, latest, month_partition, months_of

#: The sketch has 2**SKETCH_BITS places: about 0.8 % standard error in some 8 KB.
SKETCH_BITS = 14
SUMMARY = "route_summary"
SERVICES = ("yellow_trip", "green_trip")


def summarise_months(tables: Snapshot, unified: DataFrame) -> Snapshot:
    """A draft in which the months of ``unified`` (all their trips) have a new summary."""
    route = F.xxhash64("pickup_zone", F.col("pickup_zone").isNull(), "dropoff_zone", F.col("dropoff_zone").isNull())
    months = travelled(unified).groupBy(month_partition(F.col("pickup_datetime")).alias(PARTITION), "service_type").agg(
        F.count("*").alias("trips"), F.hll_sketch_agg(route, SKETCH_BITS).alias("routes"))
    part = tables.write(months, SUMMARY)
    return tables.with_parts(tables.write(months.limit(0), SUMMARY, months_of(tables.rows_of(part))), part)


def routes_by_range(tables: Snapshot, first_month: str, last_month: str) -> DataFrame:
    """Trips and different routes of every range of months between two ('yyyy-MM'), by service and for all."""
    first, last = (F.lit(f"{month}-01").cast("date") for month in (first_month, last_month))
    steps = lambda start, end: F.explode(F.sequence(start, end, F.expr("interval 1 month")))
    month = F.to_date(F.col(PARTITION).cast("string"), "yyyyMM")
    summary = tables.read(SUMMARY).where(month.between(first, last))
    # Each month goes to all ranges that it lies in.
    filled = summary.select(month.alias("month"), F.explode(F.array("service_type", F.lit("all"))).alias("service_type"), "trips", "routes")
    filled = filled.select("*", steps(first, F.col("month")).alias("from_month")).select("*", steps(F.col("month"), last).alias("to_month"))
    names = F.explode(F.array(*map(F.lit, (*SERVICES, "all")))).alias("service_type")
    empty = tables.spark.range(1).select(steps(first, last).alias("from_month")).select("from_month", names)
    empty = empty.select("*", steps(F.col("from_month"), last).alias("to_month"))
    rows = filled.drop("month").unionByName(empty, allowMissingColumns=True)
    merged = rows.groupBy("from_month", "to_month", "service_type").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"), F.hll_union_agg("routes").alias("routes"))
    return merged.select("from_month", "to_month", "service_type", "trips",
                         F.when(F.col("trips") > 0, F.hll_sketch_estimate("routes")).otherwise(F.lit(0)).cast("long").alias("distinct_routes"))


def distinct_routes_by_month_range(spark: SparkSession, data_dir: str, first_month: str = "2022-01", last_month: str = "2025-08") -> DataFrame:
    """Different routes of all landed trips for every range of months."""
    tables = summarise_months(latest(spark, run_folder(spark, "routes")), unified_trips_of(spark, data_dir)).publish()
    return routes_by_range(tables, first_month, last_month)


# ---------------------------------------------------------------- equivalent SQL (DuckDB), used to check the job

#: Exact numbers of routes for a few ranges; the job may be off by a few per cent.
ROUTES_SQL = "WITH " + UNIFIED_TRIPS_CTE_SQL + """,
ranges AS (SELECT * FROM (VALUES (DATE '2022-01-01', DATE '2025-08-01'), (DATE '2023-05-01', DATE '2023-05-01'),
                                 (DATE '2023-11-01', DATE '2024-02-01')) AS r(from_month, to_month)),
trips AS (SELECT service_type AS service, date_trunc('month', pickup_datetime) AS month, {'p': pickup_zone, 'd': dropoff_zone} AS route
          FROM unified WHERE trip_distance > 0 AND total_amount >= 0)
SELECT from_month, to_month, s.name AS service_type, COUNT(*) AS trips, COUNT(DISTINCT route) AS distinct_routes
FROM ranges JOIN trips ON month BETWEEN from_month AND to_month
JOIN (VALUES ('yellow_trip'), ('green_trip'), ('all')) AS s(name) ON s.name IN (service, 'all')
GROUP BY ALL
"""
