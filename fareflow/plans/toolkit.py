"""Reshaping, scalar and legacy jobs over the trip tables, with equivalent SQL for checking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions import labels as L
from fareflow.functions.calendar import weekday_sunday0, whole_seconds
from fareflow.functions.keys import SURROGATE_KEY_NULL, key_text, legacy_trip_uid, surrogate_key
from fareflow.functions.numeric import haversine_distance, safe_add, safe_divide, safe_subtract, width_bucket
from fareflow.functions.text import slugify, slugify_name, url_host, url_parameter, url_path
from fareflow.operators import reshape as R
from fareflow.session import broadcast_if_small, run_folder, write_table
from fareflow.sources.tables import read_landed, read_ledger, read_table, read_zones


def valid_trip_conditions(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> dict[str, Column]:
    """What makes a trip valid: distance, fare and passengers > 0, and more than 60 s (whole seconds)."""
    seconds = F.unix_timestamp(whole_seconds(F.col(dropoff))) - F.unix_timestamp(whole_seconds(F.col(pickup)))
    return {"distance": F.col("trip_distance") > 0, "fare": F.col("fare_amount") > 0, "passengers": F.col("passenger_count") > 0,
            "duration": seconds > 60}


def valid_trip_expression(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Whether all conditions hold: false if any is false, else null if any is null."""
    return reduce(lambda a, b: a & b, valid_trip_conditions(pickup, dropoff).values())


def url_parts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and utm_source of every page URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return pages.select("page_id", url_host(F.col("url")).alias("url_host"),
                        url_path(F.col("url")).alias("url_path"),
                        url_parameter(F.col("url"), "utm_source").alias("utm_source"))


URL_PARTS_SQL = """
WITH s AS (SELECT page_id, url,
                  replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS bare
           FROM pages),
p AS (SELECT *, coalesce(nullif(strpos(url, '/'), 0), strpos(url, '?') - 1) AS pos FROM s)
SELECT page_id,
       split_part(split_part(bare, '/', 1), '?', 1) AS url_host,
       split_part(right(url, length(url) - pos), '?', 1) AS url_path,
       nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source
FROM p
"""


def slugify_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug of each zone name."""
    zones = read_zones(spark, data_dir)
    return zones.select("locationid", "zone", slugify(F.col("zone")).alias("zone_slug"))


SLUGIFY_ZONES_SQL = """
WITH s AS (SELECT locationid, zone,
                  regexp_replace(regexp_replace(lower(zone), '[ \\-]+', '_', 'g'), '[^a-z0-9_]+', '', 'g') AS slug
           FROM taxi_zones)
SELECT locationid, zone, CASE WHEN regexp_matches(slug, '^[0-9]') THEN '_' || slug ELSE slug END AS zone_slug
FROM s
"""


def valid_trip_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow row with is_valid_trip (three-valued)."""
    y = read_landed(spark, data_dir, "yellow")
    return y.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
                    "passenger_count", "source_file", valid_trip_expression().alias("is_valid_trip"))


VALID_TRIP_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, passenger_count, source_file,
       (trip_distance > 0 AND fare_amount > 0 AND passenger_count > 0
        AND date_diff('second', date_trunc('second', tpep_pickup_datetime),
                      date_trunc('second', tpep_dropoff_datetime)) > 60) AS is_valid_trip
FROM yellow_tripdata
"""


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean tip/fare per payment type, ignoring zero or missing fares."""
    y = read_landed(spark, data_dir, "yellow")
    return y.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(safe_divide(F.col("tip_amount"), F.col("fare_amount"))).alias("tip_rate"))


TIP_RATE_SQL = """
SELECT payment_type, COUNT(*) AS trips, AVG(tip_amount / nullif(fare_amount, 0)) AS tip_rate
FROM yellow_tripdata GROUP BY payment_type
"""

#: Identity of a yellow trip record across files.
TRIP_IDENTITY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
DEDUPE_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                  "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
                  "payment_type", "fare_amount", "tip_amount", "total_amount", "source_file"]


def latest_trip_versions(yellow: DataFrame) -> DataFrame:
    """One row per trip identity: the latest file's row, then the largest total and tip.

    ``max_by`` over the ordering struct is an aggregate, so repeats and re-sends
    collapse in the map-side partial aggregation before the shuffle. Its struct
    buffer makes Spark aggregate by sorting on the trip key (spill-safe), which is
    no costlier than the window alternative's shuffle-and-sort. Null ordering
    values lose against non-null ones (nulls last).
    """
    rest = [c for c in DEDUPE_COLUMNS if c not in TRIP_IDENTITY]
    order = F.struct("source_file", "total_amount", "tip_amount")
    kept = yellow.groupBy(*TRIP_IDENTITY).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return kept.select(*TRIP_IDENTITY, "_row.*").select(*DEDUPE_COLUMNS)


def dedupe_latest_trip_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow records deduplicated by trip identity, preferring the latest re-sent file."""
    return latest_trip_versions(read_landed(spark, data_dir, "yellow"))


DEDUPE_LATEST_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount,
       source_file
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                                   PULocationID, DOLocationID
                                   ORDER BY source_file DESC NULLS LAST, total_amount DESC NULLS LAST,
                                            tip_amount DESC NULLS LAST) AS rn
      FROM yellow_tripdata)
WHERE rn = 1
"""


def payment_count_columns() -> dict:
    """payment code -> count column name, e.g. 1 -> 'n_credit_card'."""
    return {code: "n_" + slugify_name(label) for code, label in L.PAYMENT_TYPE_NAMES.items()}


def pivot_daily_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, one row count per payment label, 0 for empty cells, plus n_other."""
    y = read_landed(spark, data_dir, "yellow")
    return R.pivot_counts(y, [F.to_date("tpep_pickup_datetime").alias("pickup_date")], F.col("payment_type"),
                          payment_count_columns(), other_alias="n_other")


def _pivot_sql() -> str:
    cols = ",\n       ".join(f"COUNT(*) FILTER (WHERE payment_type = {code}) AS {name}"
                             for code, name in payment_count_columns().items())
    return f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       {cols},
       COUNT(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS n_other
FROM yellow_tripdata GROUP BY 1
"""


PIVOT_PAYMENT_COUNTS_SQL = _pivot_sql()


def union_relations_superset(spark: SparkSession, data_dir: str, include=None, exclude=None,
                             where=None) -> DataFrame:
    """Green and yellow landed rows unioned by name over the superset of columns."""
    rels = {"green_tripdata": read_landed(spark, data_dir, "green"),
            "yellow_tripdata": read_landed(spark, data_dir, "yellow")}
    return R.union_relations(rels, include=include, exclude=exclude, where=where)


UNION_SUPERSET_SQL = """
SELECT 'green_tripdata' AS _source_relation, VendorID, PULocationID, DOLocationID, total_amount, source_file
FROM green_tripdata
UNION ALL
SELECT 'yellow_tripdata', VendorID, PULocationID, DOLocationID, total_amount, source_file FROM yellow_tripdata
"""

#: Trip-platform tables a folder holds, registered under their own names.
PLATFORM_TABLES = ["yellow_tripdata", "green_tripdata", "taxi_zones", "ingest_ledger"]


def register_tables(spark: SparkSession, data_dir: str, names=PLATFORM_TABLES) -> None:
    """Declare the folder's tables as views named after the tables."""
    readers = {"yellow_tripdata": lambda: read_landed(spark, data_dir, "yellow"),
               "green_tripdata": lambda: read_landed(spark, data_dir, "green"),
               "taxi_zones": lambda: read_zones(spark, data_dir),
               "ingest_ledger": lambda: read_ledger(spark, data_dir)}
    for name in names:
        readers[name]().createOrReplaceTempView(name)


def union_tables_by_name_pattern(spark: SparkSession, data_dir: str, pattern: str = "%_tripdata",
                                 exclude: str | None = None) -> DataFrame:
    """Union the declared tables whose names match ``pattern`` (LIKE, case-insensitive)."""
    register_tables(spark, data_dir)
    found = R.union_tables_by_pattern(spark, pattern, exclude)
    if found is None:
        return spark.createDataFrame([], "_source_relation string")
    return found


def column_values_by_frequency(spark: SparkSession, data_dir: str, column: str = "store_and_fwd_flag",
                               where=None, max_records: int | None = None) -> DataFrame:
    """Distinct values of a yellow column by frequency (nulls included)."""
    return R.column_values_by_frequency(read_landed(spark, data_dir, "yellow"), column, where, max_records)


COLUMN_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS position, value, n
FROM (SELECT store_and_fwd_flag AS value, COUNT(*) AS n FROM yellow_tripdata GROUP BY 1)
"""


def star_column_selection(spark: SparkSession, data_dir: str, except_=("service_zone",),
                          prefix: str = "zone_", suffix: str = "") -> DataFrame:
    """Zone lookup columns except a list, renamed with prefix and suffix."""
    return R.star(read_zones(spark, data_dir), list(except_), prefix, suffix)


STAR_SQL = "SELECT locationid AS zone_locationid, borough AS zone_borough, zone AS zone_zone FROM taxi_zones"


def empty_strings_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows with '' turned into null in every string column."""
    return R.empty_strings_to_null(read_landed(spark, data_dir, "yellow"))


EMPTY_STRINGS_SQL = """
SELECT tpep_pickup_datetime, nullif(store_and_fwd_flag, '') AS store_and_fwd_flag, PULocationID, total_amount,
       nullif(source_file, '') AS source_file
FROM yellow_tripdata
"""


def surrogate_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 key of vendor, pickup second, zones and rate code, nulls as the fixed sentinel."""
    y = read_landed(spark, data_dir, "yellow")
    fields = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "RatecodeID"]
    parts = [key_text(F.col(c), y.schema[c].dataType) for c in fields]
    return y.select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "source_file",
                    surrogate_key(*parts).alias("trip_key"))


SURROGATE_KEY_SQL = f"""
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, source_file,
       md5(coalesce(CAST(VendorID AS VARCHAR), '{SURROGATE_KEY_NULL}') || '-' ||
           coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '{SURROGATE_KEY_NULL}') || '-' ||
           coalesce(CAST(PULocationID AS VARCHAR), '{SURROGATE_KEY_NULL}') || '-' ||
           coalesce(CAST(DOLocationID AS VARCHAR), '{SURROGATE_KEY_NULL}') || '-' ||
           coalesce(CAST(RatecodeID AS VARCHAR), '{SURROGATE_KEY_NULL}')) AS trip_key
FROM yellow_tripdata
"""


def legacy_trip_md5_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy MD5 trip id of green rows (nulls skipped)."""
    g = read_landed(spark, data_dir, "green")
    return g.select("lpep_pickup_datetime", "lpep_dropoff_datetime", "total_amount",
                    legacy_trip_uid(F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"),
                                    F.col("total_amount")).alias("trip_uid"))


LEGACY_MD5_SQL = """
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, total_amount,
       md5(concat_ws('||', strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                     strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                     CAST(CAST(total_amount AS DECIMAL(18, 2)) AS VARCHAR))) AS trip_uid
FROM green_tripdata
"""


def safe_amount_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-safe surcharge sum, net fare and tip share of yellow rows."""
    y = read_landed(spark, data_dir, "yellow")
    return y.select(
        "source_file", "total_amount",
        safe_add(F.col("congestion_surcharge"), F.col("Airport_fee"), F.col("cbd_congestion_fee"))
        .cast("double").alias("surcharges"),
        safe_subtract(F.col("total_amount"), F.col("tip_amount"), F.col("tolls_amount"))
        .cast("double").alias("net_fare"),
        safe_divide(F.col("tip_amount"), F.col("total_amount")).alias("tip_share"))


SAFE_ARITHMETIC_SQL = """
SELECT source_file, total_amount,
       coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0) + coalesce(cbd_congestion_fee, 0) AS surcharges,
       coalesce(total_amount, 0) - coalesce(tip_amount, 0) - coalesce(tolls_amount, 0) AS net_fare,
       tip_amount / nullif(total_amount, 0) AS tip_share
FROM yellow_tripdata
"""


def fare_width_bucket(spark: SparkSession, data_dir: str, min_value: float = 0.0, max_value: float = 100.0,
                      num_buckets: int = 10) -> DataFrame:
    """Equal-width fare bucket of every yellow row."""
    y = read_landed(spark, data_dir, "yellow")
    return y.select("fare_amount", width_bucket(F.col("fare_amount"), min_value, max_value, num_buckets)
                    .alias("bucket"))


WIDTH_BUCKET_SQL = """
SELECT fare_amount,
       CASE WHEN fare_amount IS NULL THEN NULL
            ELSE CAST(least(ceil((fare_amount - 0) / 10.0), 11) + CASE WHEN fare_amount % 10.0 = 0 THEN 1 ELSE 0 END
                      AS BIGINT) END AS bucket
FROM yellow_tripdata
"""

#: Money columns of the yellow feed, in feed order.
YELLOW_MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                        "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]


def unpivot_trip_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (field_name, value) row per yellow row and money column, nulls kept."""
    y = read_landed(spark, data_dir, "yellow")
    return R.unpivot(y, ["source_file", "tpep_pickup_datetime", "PULocationID", "DOLocationID"],
                     YELLOW_MONEY_COLUMNS, "field_name", "value", "double")


UNPIVOT_SQL = """
WITH t AS (SELECT source_file, tpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, extra, mta_tax,
                  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
                  Airport_fee, cbd_congestion_fee FROM yellow_tripdata)
SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR field_name IN (
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, Airport_fee, cbd_congestion_fee))
"""


def load_taxi_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup as a typed dimension table; placeholder strings stay values."""
    return write_table(read_zones(spark, data_dir), run_folder(spark, "taxi_zone_lookup"))


ZONE_LOOKUP_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"


def legacy_green_summary(green: DataFrame) -> DataFrame:
    """Legacy green summary per vendor, calendar parts, payment label and hour."""
    pickup, dropoff = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    seconds = F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)
    kept = green.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
                       & (F.col("passenger_count") > 0) & (seconds > 60))
    weekday = weekday_sunday0(pickup)
    keys = [
        L.code_label(F.col("VendorID"), L.LEGACY_VENDOR_LABELS, "Other").alias("vendor_label"),
        F.month(pickup).alias("trip_month"), F.quarter(pickup).alias("trip_quarter"),
        F.dayofmonth(pickup).alias("trip_day"), weekday.alias("trip_weekday"),
        F.when(weekday.isin(0, 6), "Weekend").otherwise("Weekday").alias("day_type"),
        L.code_label(F.col("payment_type"), L.LEGACY_PAYMENT_LABELS, "Other").alias("payment_type_label"),
        F.hour(pickup).alias("trip_hour"),
    ]
    hour = F.hour(pickup)
    mean_distance = F.avg("trip_distance")
    agg = kept.groupBy(*keys).agg(
        F.when(mean_distance <= 2, "Short").when(mean_distance <= 5, "Medium").otherwise("Long").alias("trip_type"),
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.avg("trip_distance"), 2).alias("avg_distance"),
        F.round(F.sum("trip_distance"), 2).alias("total_distance"),
        F.round(F.avg("fare_amount"), 2).alias("avg_fare"),
        F.round(F.sum("fare_amount"), 2).alias("total_fare"),
        F.round(F.sum("tip_amount"), 2).alias("total_tip"),
        F.round(F.avg("tip_amount"), 2).alias("avg_tip"),
        F.round(F.avg("total_amount"), 2).alias("avg_total"),
        F.round(F.avg("passenger_count"), 2).alias("avg_passenger_count"),
        F.countDistinct("PULocationID").alias("unique_pickup_locations"),
        F.min(pickup).alias("first_trip"), F.max(pickup).alias("last_trip"),
        F.count_if(hour.between(6, 9)).alias("peak_morning_hours"),
        F.count_if(hour.between(17, 19)).alias("peak_evening_hours"),
        F.round(F.max(seconds / 60.0), 2).alias("trip_duration_minutes"),
        F.round(F.avg(F.col("tip_amount") / F.col("fare_amount")), 2).alias("tip_rate"),
    )
    return agg


def legacy_green_trip_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy green summary mart, overwritten as a table."""
    return write_table(legacy_green_summary(read_landed(spark, data_dir, "green")),
                       run_folder(spark, "marts_green_tripdata_summary"))


LEGACY_GREEN_SUMMARY_SQL = """
WITH k AS (
  SELECT *, date_diff('second', date_trunc('second', lpep_pickup_datetime),
                      date_trunc('second', lpep_dropoff_datetime)) AS secs,
         CAST(dayofweek(lpep_pickup_datetime) AS INTEGER) AS wd
  FROM green_tripdata
  WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count > 0
    AND date_diff('second', date_trunc('second', lpep_pickup_datetime),
                  date_trunc('second', lpep_dropoff_datetime)) > 60)
SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' ELSE 'Other' END
         AS vendor_label,
       CAST(month(lpep_pickup_datetime) AS INTEGER) AS trip_month,
       CAST(quarter(lpep_pickup_datetime) AS INTEGER) AS trip_quarter,
       CAST(day(lpep_pickup_datetime) AS INTEGER) AS trip_day, wd AS trip_weekday,
       CASE WHEN wd IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' ELSE 'Other' END
         AS payment_type_label,
       CAST(hour(lpep_pickup_datetime) AS INTEGER) AS trip_hour,
       CASE WHEN AVG(trip_distance) <= 2 THEN 'Short' WHEN AVG(trip_distance) <= 5 THEN 'Medium' ELSE 'Long' END
         AS trip_type,
       COUNT(*) AS trip_count, round(AVG(trip_distance), 2) AS avg_distance,
       round(SUM(trip_distance), 2) AS total_distance, round(AVG(fare_amount), 2) AS avg_fare,
       round(SUM(fare_amount), 2) AS total_fare, round(SUM(tip_amount), 2) AS total_tip,
       round(AVG(tip_amount), 2) AS avg_tip, round(AVG(total_amount), 2) AS avg_total,
       round(AVG(passenger_count), 2) AS avg_passenger_count,
       COUNT(DISTINCT PULocationID) AS unique_pickup_locations,
       MIN(lpep_pickup_datetime) AS first_trip, MAX(lpep_pickup_datetime) AS last_trip,
       COUNT(*) FILTER (WHERE hour(lpep_pickup_datetime) BETWEEN 6 AND 9) AS peak_morning_hours,
       COUNT(*) FILTER (WHERE hour(lpep_pickup_datetime) BETWEEN 17 AND 19) AS peak_evening_hours,
       round(MAX(secs / 60.0), 2) AS trip_duration_minutes,
       round(AVG(tip_amount / fare_amount), 2) AS tip_rate
FROM k GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def trips_per_calendar_step(spark: SparkSession, data_dir: str, datepart: str = "day", start: str = "2022-01-01",
                            end: str = "2025-09-01") -> DataFrame:
    """Unbroken calendar from ``start`` up to ``end`` with each service's trips per step, 0 without any."""
    if end <= start:
        raise ValueError("the end must be after the start")
    column = f"date_{datepart}"
    spine = R.date_spine(spark, start, end, datepart)
    out = spine
    for service in ("yellow", "green"):
        pickup = F.col(schemas.SERVICES[service][2])
        rows = read_landed(spark, data_dir, service).where((pickup >= F.lit(start).cast("timestamp"))
                                                           & (pickup < F.lit(end).cast("timestamp")))
        if datepart == "month":  # months are counted from the start's day of the month
            months = F.floor(F.months_between(F.to_date(pickup), F.lit(start).cast("date")) + 1e-9).cast("int")
            step = F.add_months(F.lit(start).cast("date"), months)
        elif datepart == "hour":
            step = F.date_trunc("hour", pickup)
        else:
            width = {"day": 1, "week": 7}[datepart]
            days = F.datediff(pickup, F.lit(start).cast("date"))
            step = F.date_add(F.lit(start).cast("date"), (F.floor(days / width) * width).cast("int"))
        counts = rows.groupBy(step.alias(column)).agg(F.count("*").alias(f"{service}_trips"))
        out = out.join(counts, column, "left")
    return out.fillna(0, ["yellow_trips", "green_trips"])


TRIPS_PER_DAY_SQL = """
SELECT CAST(d AS DATE) AS date_day,
       (SELECT count(*) FROM yellow_tripdata WHERE CAST(tpep_pickup_datetime AS DATE) = d) AS yellow_trips,
       (SELECT count(*) FROM green_tripdata WHERE CAST(lpep_pickup_datetime AS DATE) = d) AS green_trips
FROM range(DATE '2022-01-01', DATE '2025-09-01', INTERVAL 1 DAY) AS days(d)
"""


def numbers_up_to(spark: SparkSession, data_dir: str, upper_bound: int | None = None) -> DataFrame:
    """The whole numbers from 1 to ``upper_bound``, by default one for each yellow trip record."""
    if upper_bound is None:
        upper_bound = read_landed(spark, data_dir, "yellow").count()
    return R.generate_series(spark, upper_bound)


NUMBERS_SQL = "SELECT generated_number FROM range(1, (SELECT count(*) + 1 FROM yellow_tripdata)) AS n(generated_number)"


def trip_distance_as_the_crow_flies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of pickup and dropoff zone: yellow trips, miles between the zones' centres, mean miles driven.

    The distance is null where a zone has no place or isn't in the table of coordinates.
    """
    pairs = read_landed(spark, data_dir, "yellow").groupBy("PULocationID", "DOLocationID").agg(
        F.count("*").alias("trips"), F.avg("trip_distance").alias("mean_trip_miles"))
    points = read_table(spark, data_dir, "zone_coordinates").select("locationid", "latitude", "longitude")
    points = broadcast_if_small(points)
    for side in ("PU", "DO"):
        pairs = pairs.join(points.toDF(f"{side}LocationID", f"{side}_lat", f"{side}_lon"), f"{side}LocationID", "left")
    miles = haversine_distance(F.col("PU_lat"), F.col("PU_lon"), F.col("DO_lat"), F.col("DO_lon"))
    return pairs.select("PULocationID", "DOLocationID", "trips", miles.alias("straight_miles"), "mean_trip_miles")
