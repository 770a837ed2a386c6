"""Staging, unification and the three trip marts.

Data flow: landed files -> batch rows (typed) -> staged rows (snake-case names,
code labels, pickup hour, ISO weekday, duration) -> unified trips (both services,
pickup and dropoff zone attached) -> daily performance, hourly demand and
origin-destination marts.

Scale notes: staging is a pure projection (no shuffle). The zone lookup is a
fixed-size dimension and joins by broadcast after its size is checked. Each mart is
one hash aggregation with map-side partial aggregation, so a hot pickup zone is
pre-aggregated inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import labels as L
from fareflow.functions.calendar import duration_minutes, iso_weekday
from fareflow.session import broadcast_if_small, run_folder, write_table
from fareflow.sources.ingest import align_to_batch, run_time_literal
from fareflow.sources.tables import read_landed, read_zones

YELLOW_SERVICE = "yellow_trip"
GREEN_SERVICE = "green_trip"

#: Batch column -> staged column name, per service (other columns keep their names).
_COMMON_RENAMES = {
    "VendorID": "vendor_id",
    "store_and_fwd_flag": "store_and_forward_flag",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}
RENAMES = {
    "yellow": {**_COMMON_RENAMES, "tpep_pickup_datetime": "pickup_datetime",
               "tpep_dropoff_datetime": "dropoff_datetime"},
    "green": {**_COMMON_RENAMES, "lpep_pickup_datetime": "pickup_datetime",
              "lpep_dropoff_datetime": "dropoff_datetime"},
}

STAGED_YELLOW_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_forward_flag", "rate_code_id",
    "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "congestion_surcharge", "file_name", "ingest_time", "dbt_loaded_at",
    "vendor_name", "payment_type_name", "rate_code_description",
    "store_and_forward_flag_description", "service_type", "pickup_hour", "pickup_day_of_week",
    "trip_duration_minutes",
]
STAGED_GREEN_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_forward_flag", "rate_code_id",
    "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "trip_type", "congestion_surcharge", "file_name", "ingest_time",
    "dbt_loaded_at", "vendor_name", "payment_type_name", "trip_type_name", "rate_code_description",
    "store_and_forward_flag_description", "service_type", "pickup_hour", "pickup_day_of_week",
    "trip_duration_minutes",
]
ZONE_COLUMNS = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
UNIFIED_COLUMNS = STAGED_GREEN_COLUMNS + ZONE_COLUMNS


def standardize(batch: DataFrame, service: str, loaded_at: Column | None = None) -> DataFrame:
    """Rename batch columns to snake case and add the model load time."""
    renames = RENAMES[service]
    cols = [F.col(c).alias(renames.get(c, c)) for c in batch.columns]
    return batch.select(*cols, (loaded_at if loaded_at is not None else F.current_timestamp())
                        .alias("dbt_loaded_at"))


def categorize(std: DataFrame, service: str) -> DataFrame:
    """Add vendor, payment, rate-code, flag (and green trip-type) labels and service type."""
    vendors = L.GREEN_VENDOR_NAMES if service == "green" else L.VENDOR_NAMES
    extra = {
        "vendor_name": L.code_label(F.col("vendor_id"), vendors, "Unknown"),
        "payment_type_name": L.code_label(F.col("payment_type"), L.PAYMENT_TYPE_NAMES),
    }
    if service == "green":
        extra["trip_type_name"] = L.code_label(F.col("trip_type"), L.TRIP_TYPE_NAMES)
    extra["rate_code_description"] = L.code_label(F.col("rate_code_id"), L.RATE_CODE_DESCRIPTIONS, "Unknown")
    extra["store_and_forward_flag_description"] = L.code_label(
        F.col("store_and_forward_flag"), L.STORE_AND_FORWARD_DESCRIPTIONS, "Unknown")
    extra["service_type"] = F.lit(YELLOW_SERVICE if service == "yellow" else GREEN_SERVICE)
    return std.select("*", *[c.alias(n) for n, c in extra.items()])


def add_trip_features(cat: DataFrame) -> DataFrame:
    """Pickup hour, ISO weekday and duration in minutes."""
    return cat.select(
        "*",
        F.hour("pickup_datetime").alias("pickup_hour"),
        iso_weekday(F.col("pickup_datetime")).alias("pickup_day_of_week"),
        duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_duration_minutes"),
    )


def stage_batch(batch: DataFrame, service: str, loaded_at: Column | None = None) -> DataFrame:
    """Staged rows of a batch-typed frame: standardize -> categorize -> features."""
    cols = STAGED_GREEN_COLUMNS if service == "green" else STAGED_YELLOW_COLUMNS
    return (batch.transform(lambda d: standardize(d, service, loaded_at))
            .transform(lambda d: categorize(d, service))
            .transform(add_trip_features)
            .select(*cols))


def stage_landed(landed: DataFrame, service: str, run_time=None) -> DataFrame:
    """Full staging run over landed rows: align to the batch schema, then stage."""
    batch, _ = align_to_batch(landed, service, run_time)
    return stage_batch(batch, service, run_time_literal(run_time))


def zone_side(zones: DataFrame, side: str) -> DataFrame:
    """Zone lookup renamed for the pickup or dropoff end of a trip."""
    return zones.select(F.col("locationid").alias(f"{side}_location_id"),
                        F.col("zone").alias(f"{side}_zone"),
                        F.col("borough").alias(f"{side}_borough"))


BOTH_SIDES = ("pickup", "dropoff")


def attach_zones(trips: DataFrame, zones: DataFrame, sides=BOTH_SIDES) -> DataFrame:
    """Left-join zone and borough for the pickup and/or the dropoff id.

    The lookup has one row per id, so the join never multiplies rows; ids absent
    from the lookup keep the row with null zone and borough. The size check lets
    the lookup be broadcast, so the joins run in the scan stage with no shuffle.
    """
    dim = broadcast_if_small(zones.select("locationid", "zone", "borough"))
    out = trips
    for side in sides:
        out = out.join(zone_side(dim, side), f"{side}_location_id", "left")
    return out


def unify(staged_green: DataFrame, staged_yellow: DataFrame, zones: DataFrame, sides=BOTH_SIDES) -> DataFrame:
    """Both services in one frame (yellow gets null green-only columns) with zones.

    ``sides`` limits the zone columns to the ends a consumer needs (marts keyed by
    the pickup zone skip the dropoff lookup).
    """
    both = staged_green.unionByName(staged_yellow, allowMissingColumns=True)
    cols = STAGED_GREEN_COLUMNS + [c for c in ZONE_COLUMNS if c.split("_")[0] in sides]
    return attach_zones(both, zones, sides).select(*cols)


def unify_landed(yellow: DataFrame, green: DataFrame, zones: DataFrame, run_time=None,
                 sides=BOTH_SIDES) -> DataFrame:
    """Unified trips from landed rows of both services (first full run)."""
    return unify(stage_landed(green, "green", run_time), stage_landed(yellow, "yellow", run_time), zones, sides)


# ---------------------------------------------------------------- marts


def well_priced(unified: DataFrame) -> DataFrame:
    """Trips with fare, tip, congestion surcharge and passengers >= 0 and distance > 0; nulls fail."""
    return unified.where(
        (F.col("fare_amount") >= 0) & (F.col("tip_amount") >= 0) & (F.col("congestion_surcharge") >= 0)
        & (F.col("passenger_count") >= 0) & (F.col("trip_distance") > 0))


def daily_performance(unified: DataFrame) -> DataFrame:
    """Trips, passengers, fares, tips, congestion fees and revenue per day, borough, service.

    Only rows of ``well_priced`` trips count. Sums are in double.
    """
    fare = F.col("fare_amount").cast("double")
    tip = F.col("tip_amount").cast("double")
    congestion = F.col("congestion_surcharge").cast("double")
    kept = well_priced(unified)
    return (kept.groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                         F.col("pickup_borough").alias("borough"), "service_type")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.sum(F.col("passenger_count").cast("long")).alias("total_passengers"),
                 F.sum(fare).alias("total_fare"),
                 F.sum(tip).alias("total_tips"),
                 F.sum(congestion).alias("total_congestion_fees"),
                 F.sum(fare + tip + congestion).alias("total_revenue")))


def hourly_demand(unified: DataFrame) -> DataFrame:
    """Trip counts per pickup date, hour, zone name, borough and service."""
    return (unified.groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                            F.hour("pickup_datetime").alias("pickup_hour"),
                            "pickup_zone", "pickup_borough", "service_type")
            .agg(F.count(F.lit(1)).alias("total_trips")))


def travelled(unified: DataFrame) -> DataFrame:
    """Trips with distance > 0 and total_amount >= 0; nulls fail."""
    return unified.where((F.col("trip_distance") > 0) & (F.col("total_amount") >= 0))


def location_network(unified: DataFrame) -> DataFrame:
    """Per (pickup zone, dropoff zone): trips, mean distance, total amount, mean minutes.

    Only ``travelled`` trips count. Values are rounded half-to-even to two decimals.
    """
    return (travelled(unified).groupBy(F.col("pickup_zone").alias("source_location"),
                         F.col("dropoff_zone").alias("target_location"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.bround(F.avg(F.col("trip_distance").cast("double")), 2).alias("avg_distance"),
                 F.bround(F.sum(F.col("total_amount").cast("double")), 2).alias("sum_total_amounts"),
                 F.bround(F.avg("trip_duration_minutes"), 2).alias("avg_duration_minutes")))


def zone_months(unified: DataFrame) -> DataFrame:
    """Trips, fares and revenue per month and pickup zone, against the month before, ranked by trips.

    Only ``well_priced`` trips count; those without a known zone form one group. Both windows
    run over the aggregated rows: one per month of a zone, or per zone of a month.
    """
    fare = F.col("fare_amount").cast("double")
    revenue = fare + F.col("tip_amount").cast("double") + F.col("congestion_surcharge").cast("double")
    months = (well_priced(unified)
              .groupBy(F.trunc("pickup_datetime", "month").alias("month"), "pickup_zone", "pickup_borough")
              .agg(F.count(F.lit(1)).alias("num_trips"), F.sum(fare).alias("total_fare"),
                   F.sum(revenue).alias("total_revenue")))
    history = Window.partitionBy("pickup_zone", "pickup_borough").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    return (months.withColumn("previous_revenue", F.when(follows, F.lag("total_revenue").over(history)))
            .withColumn("revenue_ratio", F.when(F.col("previous_revenue") != 0,
                                                F.col("total_revenue") / F.col("previous_revenue")))
            .withColumn("trips_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("num_trips")))
                        .cast("long")))


def driver_balance(unified: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips that leave and reach each zone per weekday and hour, ranked by the shortage of arrivals.

    Both ends of a trip come from one scan and are counted by zone id before names are joined,
    so a busy zone is one row per weekday and hour by then. Ends with an unknown id don't count.
    """
    def end(side: str, leaves: int) -> Column:
        time = F.col(f"{side}_datetime")
        return F.struct(F.col(f"{side}_location_id").alias("locationid"), iso_weekday(time).cast("int").alias("day_of_week"),
                        F.hour(time).alias("hour"), F.lit(leaves).alias("leaves"))

    ends = (unified.select(F.inline(F.array(end("pickup", 1), end("dropoff", 0))))
            .groupBy("locationid", "day_of_week", "hour")
            .agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals")))
    named = ends.join(broadcast_if_small(zones.select("locationid", "zone", "borough")), "locationid")
    balance = (named.groupBy("zone", "borough", "day_of_week", "hour")
               .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
               .withColumn("net_arrivals", F.col("arrivals") - F.col("departures")))
    same_hour = Window.partitionBy("day_of_week", "hour").orderBy("net_arrivals")
    return balance.withColumn("shortage_rank", F.rank().over(same_hour).cast("long"))


# ---------------------------------------------------------------- jobs over a folder of tables


def unified_trips_of(spark: SparkSession, data_dir: str, run_time=None, sides=BOTH_SIDES) -> DataFrame:
    """Unified trips (first full run) over the landed tables of ``data_dir``."""
    return unify_landed(read_landed(spark, data_dir, "yellow"), read_landed(spark, data_dir, "green"),
                        read_zones(spark, data_dir), run_time, sides)


def stage_yellow_trips(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """First full staging run of yellow trips, written to the yellow staging table."""
    staged = stage_landed(read_landed(spark, data_dir, "yellow"), "yellow", run_time)
    return write_table(staged.withColumn("yyyymm", F.date_format("pickup_datetime", "yyyyMM").cast("int")),
                       run_folder(spark, "stg_yellow_trips"), ["yyyymm"]).drop("yyyymm")


def stage_green_trips(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """First full staging run of green trips, written to the green staging table."""
    staged = stage_landed(read_landed(spark, data_dir, "green"), "green", run_time)
    return write_table(staged.withColumn("yyyymm", F.date_format("pickup_datetime", "yyyyMM").cast("int")),
                       run_folder(spark, "stg_green_trips"), ["yyyymm"]).drop("yyyymm")


def unify_trips_with_zones(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """First full run of unified trips, written partitioned by pickup month."""
    unified = unified_trips_of(spark, data_dir, run_time)
    return write_table(unified.withColumn("yyyymm", F.date_format("pickup_datetime", "yyyyMM").cast("int")),
                       run_folder(spark, "unified_trips"), ["yyyymm"]).drop("yyyymm")


def daily_taxi_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily performance mart over all landed trips, overwritten as a table."""
    return write_table(daily_performance(unified_trips_of(spark, data_dir, sides=("pickup",))),
                       run_folder(spark, "mart_daily_taxi_performance"))


def hourly_demand_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand mart over all landed trips, overwritten as a table."""
    return write_table(hourly_demand(unified_trips_of(spark, data_dir, sides=("pickup",))),
                       run_folder(spark, "mart_demand_prediction"))


def trip_location_network_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination mart over all landed trips, overwritten as a table."""
    return write_table(location_network(unified_trips_of(spark, data_dir)),
                       run_folder(spark, "trip_location_network_metrics"))


def monthly_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pickup zone did month by month, over all landed trips."""
    return zone_months(unified_trips_of(spark, data_dir, sides=("pickup",)))


def zone_driver_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where drivers run short through the week, over all landed trips."""
    return driver_balance(unified_trips_of(spark, data_dir, sides=()), read_zones(spark, data_dir))


# ---------------------------------------------------------------- equivalent SQL (DuckDB), used to check the jobs

#: Unified trips as CTEs ``staged`` and ``unified`` over the landed tables, without
#: the run-time columns. Money and distance are held as 32-bit floats like the
#: batch tables; durations are whole seconds / 60.
UNIFIED_TRIPS_CTE_SQL = """
staged AS (
  SELECT date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
         date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         CAST(passenger_count AS SMALLINT) AS passenger_count,
         CAST(trip_distance AS FLOAT) AS trip_distance, CAST(fare_amount AS FLOAT) AS fare_amount,
         CAST(tip_amount AS FLOAT) AS tip_amount, CAST(total_amount AS FLOAT) AS total_amount,
         CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge,
         source_file AS file_name, 'yellow_trip' AS service_type
  FROM yellow_tripdata
  UNION ALL
  SELECT date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime),
         PULocationID, DOLocationID, CAST(passenger_count AS SMALLINT),
         CAST(trip_distance AS FLOAT), CAST(fare_amount AS FLOAT), CAST(tip_amount AS FLOAT),
         CAST(total_amount AS FLOAT), CAST(congestion_surcharge AS FLOAT),
         source_file, 'green_trip'
  FROM green_tripdata
),
unified AS (
  SELECT s.*, date_diff('second', s.pickup_datetime, s.dropoff_datetime) / 60.0 AS trip_duration_minutes,
         pz.zone AS pickup_zone, pz.borough AS pickup_borough,
         dz.zone AS dropoff_zone, dz.borough AS dropoff_borough
  FROM staged s
  LEFT JOIN taxi_zones pz ON s.pickup_location_id = pz.locationid
  LEFT JOIN taxi_zones dz ON s.dropoff_location_id = dz.locationid
)
"""

DAILY_TAXI_PERFORMANCE_SQL = "WITH " + UNIFIED_TRIPS_CTE_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_borough AS borough, service_type,
       COUNT(*) AS num_trips, CAST(SUM(passenger_count) AS BIGINT) AS total_passengers,
       SUM(CAST(fare_amount AS DOUBLE)) AS total_fare, SUM(CAST(tip_amount AS DOUBLE)) AS total_tips,
       SUM(CAST(congestion_surcharge AS DOUBLE)) AS total_congestion_fees,
       SUM(CAST(fare_amount AS DOUBLE) + CAST(tip_amount AS DOUBLE) + CAST(congestion_surcharge AS DOUBLE))
         AS total_revenue
FROM unified
WHERE fare_amount >= 0 AND tip_amount >= 0 AND congestion_surcharge >= 0
  AND passenger_count >= 0 AND trip_distance > 0
GROUP BY 1, 2, 3
"""

ZONE_MONTHS_SQL = "WITH " + UNIFIED_TRIPS_CTE_SQL + """,
months AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_zone, pickup_borough, COUNT(*) AS num_trips,
         SUM(CAST(fare_amount AS DOUBLE)) AS total_fare,
         SUM(CAST(fare_amount AS DOUBLE) + CAST(tip_amount AS DOUBLE) + CAST(congestion_surcharge AS DOUBLE))
           AS total_revenue
  FROM unified
  WHERE fare_amount >= 0 AND tip_amount >= 0 AND congestion_surcharge >= 0
    AND passenger_count >= 0 AND trip_distance > 0
  GROUP BY 1, 2, 3
)
SELECT m.*, p.total_revenue AS previous_revenue,
       CASE WHEN p.total_revenue <> 0 THEN m.total_revenue / p.total_revenue END AS revenue_ratio,
       1 + (SELECT COUNT(*) FROM months o WHERE o.month IS NOT DISTINCT FROM m.month AND o.num_trips > m.num_trips)
         AS trips_rank
FROM months m LEFT JOIN months p
  ON p.month = m.month - INTERVAL 1 MONTH AND p.pickup_zone IS NOT DISTINCT FROM m.pickup_zone
  AND p.pickup_borough IS NOT DISTINCT FROM m.pickup_borough
"""

DRIVER_BALANCE_SQL = "WITH " + UNIFIED_TRIPS_CTE_SQL + """,
ends AS (
  SELECT pickup_location_id AS id, pickup_datetime AS moment, 1 AS leaves FROM staged
  UNION ALL
  SELECT dropoff_location_id, dropoff_datetime, 0 FROM staged
),
balance AS (
  SELECT zone, borough, CAST(isodow(moment) AS INTEGER) AS day_of_week, CAST(hour(moment) AS INTEGER) AS hour,
         CAST(SUM(leaves) AS BIGINT) AS departures, CAST(SUM(1 - leaves) AS BIGINT) AS arrivals
  FROM ends JOIN taxi_zones ON id = locationid
  GROUP BY 1, 2, 3, 4
)
SELECT *, arrivals - departures AS net_arrivals,
       RANK() OVER (PARTITION BY day_of_week, hour ORDER BY arrivals - departures) AS shortage_rank
FROM balance
"""

HOURLY_DEMAND_SQL = "WITH " + UNIFIED_TRIPS_CTE_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       pickup_zone, pickup_borough, service_type, COUNT(*) AS total_trips
FROM unified
GROUP BY 1, 2, 3, 4, 5
"""

LOCATION_NETWORK_SQL = "WITH " + UNIFIED_TRIPS_CTE_SQL + """
SELECT pickup_zone AS source_location, dropoff_zone AS target_location, COUNT(*) AS trip_count,
       round_even(AVG(CAST(trip_distance AS DOUBLE)), 2) AS avg_distance,
       round_even(SUM(CAST(total_amount AS DOUBLE)), 2) AS sum_total_amounts,
       round_even(AVG(trip_duration_minutes), 2) AS avg_duration_minutes
FROM unified
WHERE trip_distance > 0 AND total_amount >= 0
GROUP BY 1, 2
"""


def _label_sql(column: str, labels: dict, otherwise: str | None) -> str:
    cases = " ".join(f"WHEN {column} = {k!r} THEN {v!r}" if isinstance(k, str) else f"WHEN {column} = {k} THEN {v!r}"
                     for k, v in labels.items())
    tail = f" ELSE {otherwise!r}" if otherwise is not None else ""
    return f"CASE {cases}{tail} END"


def staged_sql(service: str) -> str:
    """Staged rows of one service over its landed table, without the two run-time columns."""
    green = service == "green"
    p, d = ("lpep_pickup_datetime", "lpep_dropoff_datetime") if green else ("tpep_pickup_datetime",
                                                                            "tpep_dropoff_datetime")
    vendors = L.GREEN_VENDOR_NAMES if green else L.VENDOR_NAMES
    green_cols = ("CAST(ehail_fee AS FLOAT) AS ehail_fee, " if green else "")
    green_tail = ("CAST(trip_type AS SMALLINT) AS trip_type, " if green else "")
    trip_type_name = (_label_sql("trip_type", L.TRIP_TYPE_NAMES, None) + " AS trip_type_name, " if green else "")
    return f"""
SELECT CAST(VendorID AS SMALLINT) AS vendor_id, date_trunc('second', {p}) AS pickup_datetime,
       date_trunc('second', {d}) AS dropoff_datetime, store_and_fwd_flag AS store_and_forward_flag,
       CAST(RatecodeID AS SMALLINT) AS rate_code_id, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, CAST(passenger_count AS SMALLINT) AS passenger_count,
       CAST(trip_distance AS FLOAT) AS trip_distance, CAST(fare_amount AS FLOAT) AS fare_amount,
       CAST(extra AS FLOAT) AS extra, CAST(mta_tax AS FLOAT) AS mta_tax, CAST(tip_amount AS FLOAT) AS tip_amount,
       CAST(tolls_amount AS FLOAT) AS tolls_amount, {green_cols}
       CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge, CAST(total_amount AS FLOAT) AS total_amount,
       CAST(payment_type AS SMALLINT) AS payment_type, {green_tail}
       CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge, source_file AS file_name,
       {_label_sql("VendorID", vendors, "Unknown")} AS vendor_name,
       {_label_sql("payment_type", L.PAYMENT_TYPE_NAMES, None)} AS payment_type_name, {trip_type_name}
       {_label_sql("RatecodeID", L.RATE_CODE_DESCRIPTIONS, "Unknown")} AS rate_code_description,
       {_label_sql("store_and_fwd_flag", L.STORE_AND_FORWARD_DESCRIPTIONS, "Unknown")}
         AS store_and_forward_flag_description,
       '{GREEN_SERVICE if green else YELLOW_SERVICE}' AS service_type,
       CAST(hour(date_trunc('second', {p})) AS INTEGER) AS pickup_hour,
       CAST(isodow(date_trunc('second', {p})) AS INTEGER) AS pickup_day_of_week,
       date_diff('second', date_trunc('second', {p}), date_trunc('second', {d})) / 60.0 AS trip_duration_minutes
FROM {service}_tripdata
"""


STAGED_YELLOW_SQL = staged_sql("yellow")
STAGED_GREEN_SQL = staged_sql("green")

UNIFIED_SQL = f"""
WITH g AS ({STAGED_GREEN_SQL}), y AS ({STAGED_YELLOW_SQL}),
both_services AS (SELECT * FROM g UNION ALL BY NAME SELECT * FROM y)
SELECT b.*, pz.zone AS pickup_zone, pz.borough AS pickup_borough, dz.zone AS dropoff_zone,
       dz.borough AS dropoff_borough
FROM both_services b
LEFT JOIN taxi_zones pz ON b.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON b.dropoff_location_id = dz.locationid
"""


def zone_borough_daily_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each pickup borough in the daily revenue of each service; null where that revenue is 0."""
    mart = daily_taxi_performance_mart(spark, data_dir).select("pickup_date", "service_type", F.col("borough"), "total_revenue")
    day = F.sum("total_revenue").over(Window.partitionBy("pickup_date", "service_type"))
    return mart.withColumn("revenue_share", F.col("total_revenue") / F.nullif(day, F.lit(0.0)))


REVENUE_SHARE_SQL = f"""
SELECT pickup_date, service_type, borough, total_revenue,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY pickup_date, service_type), 0) AS revenue_share
FROM ({DAILY_TAXI_PERFORMANCE_SQL})
"""
