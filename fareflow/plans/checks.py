"""Data-quality checks applied to the trip tables, with equivalent SQL for checking.

Each job reads the tables of ``data_dir`` and returns the violating rows (zero rows
is a pass) in the columns named by its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions.calendar import hour_timestamp, whole_seconds
from fareflow.operators import quality as Q
from fareflow.plans import demand as D
from fareflow.plans import elt, trips
from fareflow.plans.toolkit import latest_trip_versions, valid_trip_expression
from fareflow.plans.trips import hourly_demand, unified_trips_of
from fareflow.session import broadcast_if_small, run_folder
from fareflow.sources.tables import read_landed, read_zones

#: Money parts that add up to total_amount in the yellow feed.
YELLOW_AMOUNT_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                       "improvement_surcharge", "congestion_surcharge", "Airport_fee"]


def yellow_parts_sum():
    """Sum of the yellow money parts, left to right; cbd_congestion_fee null counts 0."""
    parts = F.col(YELLOW_AMOUNT_PARTS[0])
    for c in YELLOW_AMOUNT_PARTS[1:]:
        parts = parts + F.col(c)
    return parts + F.coalesce(F.col("cbd_congestion_fee"), F.lit(0.0))


def total_matches_parts():
    """|total_amount - sum of parts| < 0.011 (null when a part is null)."""
    return F.abs(F.col("total_amount") - yellow_parts_sum()) < F.lit(0.011)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows with trip_distance outside [0, 500]; nulls pass."""
    y = read_landed(spark, data_dir, "yellow")
    return Q.accepted_range(y, "trip_distance", 0, 500).select("source_file", "tpep_pickup_datetime",
                                                              "trip_distance")


ACCEPTED_RANGE_SQL = """
SELECT source_file, tpep_pickup_datetime, trip_distance FROM yellow_tripdata
WHERE NOT (trip_distance >= 0) OR NOT (trip_distance <= 500)
"""


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green files in which trip_type is null on every row."""
    return Q.at_least_one(read_landed(spark, data_dir, "green"), "trip_type", ["source_file"])


AT_LEAST_ONE_SQL = """
SELECT source_file, COUNT(trip_type) AS non_null FROM green_tripdata
GROUP BY source_file HAVING COUNT(trip_type) = 0
"""


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(value, count) pairs of PULocationID vs zone locationid found on one side only."""
    return Q.cardinality_equality(read_landed(spark, data_dir, "yellow"), "PULocationID",
                                  read_zones(spark, data_dir), "locationid")


CARDINALITY_EQUALITY_SQL = """
WITH l AS (SELECT PULocationID AS value, COUNT(*) AS n FROM yellow_tripdata GROUP BY 1),
     r AS (SELECT locationid AS value, COUNT(*) AS n FROM taxi_zones GROUP BY 1)
SELECT 'left' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows whose total_amount differs from the sum of its parts; nulls pass."""
    y = read_landed(spark, data_dir, "yellow")
    return Q.expression_is_true(y, total_matches_parts()).select("source_file", "tpep_pickup_datetime",
                                                                 "total_amount")


EXPRESSION_IS_TRUE_SQL = """
SELECT source_file, tpep_pickup_datetime, total_amount FROM yellow_tripdata
WHERE NOT (abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
      + improvement_surcharge + congestion_surcharge + Airport_fee + coalesce(cbd_congestion_fee, 0))) < 0.011)
"""


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup months where green does not have fewer rows than yellow."""
    g = read_landed(spark, data_dir, "green")
    y = read_landed(spark, data_dir, "yellow")
    return Q.fewer_rows_than(g, y, F.date_format("lpep_pickup_datetime", "yyyy-MM"),
                             F.date_format("tpep_pickup_datetime", "yyyy-MM"),
                             key_name="month", left_name="n_green", right_name="n_yellow")


FEWER_ROWS_THAN_SQL = """
WITH g AS (SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS month, COUNT(*) AS n FROM green_tripdata GROUP BY 1),
     y AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, COUNT(*) AS n FROM yellow_tripdata GROUP BY 1)
SELECT coalesce(g.month, y.month) AS month, coalesce(g.n, 0) AS n_green, coalesce(y.n, 0) AS n_yellow
FROM g FULL OUTER JOIN y ON g.month = y.month
WHERE coalesce(g.n, 0) >= coalesce(y.n, 0)
"""


def check_mutually_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (VendorID, PULocationID): trips overlapping the next trip, inverted or empty.

    Rows are windowed per key and pickup hour, so a zone with a large share of
    trips is split across many tasks.
    """
    y = read_landed(spark, data_dir, "yellow")
    bad = Q.mutually_exclusive_ranges(
        y, "tpep_pickup_datetime", "tpep_dropoff_datetime", ["VendorID", "PULocationID"],
        gaps="allowed", zero_length_allowed=False,
        bucket=F.date_trunc("hour", F.col("tpep_pickup_datetime")))
    return bad.select("VendorID", "PULocationID", F.col("tpep_pickup_datetime").alias("lower_bound"),
                      F.col("tpep_dropoff_datetime").alias("upper_bound"), "next_lower")


MUTUALLY_EXCLUSIVE_RANGES_SQL = """
WITH w AS (
  SELECT VendorID, PULocationID, tpep_pickup_datetime AS lower_bound, tpep_dropoff_datetime AS upper_bound,
         lead(tpep_pickup_datetime) OVER (PARTITION BY VendorID, PULocationID
                                          ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime) AS next_lower
  FROM yellow_tripdata)
SELECT * FROM w
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
   OR (next_lower IS NOT NULL AND upper_bound > next_lower)
"""


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct RatecodeID values in the forbidden list [99]."""
    return Q.not_accepted_values(read_landed(spark, data_dir, "yellow"), "RatecodeID", [99])


NOT_ACCEPTED_VALUES_SQL = "SELECT DISTINCT RatecodeID AS value FROM yellow_tripdata WHERE RatecodeID IN (99)"


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow files whose non-null improvement_surcharge has one distinct value."""
    return Q.not_constant(read_landed(spark, data_dir, "yellow"), "improvement_surcharge", ["source_file"])


NOT_CONSTANT_SQL = """
SELECT source_file, CAST(COUNT(DISTINCT improvement_surcharge) AS BIGINT) AS distinct_values
FROM yellow_tripdata GROUP BY source_file HAVING COUNT(DISTINCT improvement_surcharge) = 1
"""


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone rows whose name is empty after trimming."""
    return Q.not_empty_string(read_zones(spark, data_dir), "zone").select("locationid", "zone")


NOT_EMPTY_STRING_SQL = "SELECT locationid, zone FROM taxi_zones WHERE trim(zone) = ''"


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow files where under 98 % of rows have a passenger_count."""
    return Q.not_null_proportion(read_landed(spark, data_dir, "yellow"), "passenger_count", 0.98, 1.0,
                                 ["source_file"])


NOT_NULL_PROPORTION_SQL = """
SELECT source_file, COUNT(passenger_count) / COUNT(*) AS proportion FROM yellow_tripdata
GROUP BY source_file HAVING COUNT(passenger_count) / COUNT(*) < 0.98 OR COUNT(passenger_count) / COUNT(*) > 1
"""


def check_recency(spark: SparkSession, data_dir: str, now=None, interval: str = "2 days",
                  ignore_time: bool = False) -> DataFrame:
    """Services whose newest pickup is older than ``now`` minus ``interval`` (now: run time); see ``recency``."""
    rels = {"yellow": read_landed(spark, data_dir, "yellow").select(F.col("tpep_pickup_datetime").alias("p")),
            "green": read_landed(spark, data_dir, "green").select(F.col("lpep_pickup_datetime").alias("p"))}
    return Q.recency(rels, "p", interval, now, ignore_time, name_column="service")


RECENCY_SQL = """
SELECT * FROM (
  SELECT 'yellow' AS service, max(tpep_pickup_datetime) AS most_recent FROM yellow_tripdata
  UNION ALL
  SELECT 'green', max(lpep_pickup_datetime) FROM green_tripdata)
WHERE most_recent < CAST(current_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 2 DAY
"""


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows (payment_type <> 0) whose pickup zone id is not in the lookup."""
    y = read_landed(spark, data_dir, "yellow")
    zones = read_zones(spark, data_dir)
    bad = Q.relationships_where(y, "PULocationID", zones, "locationid", from_condition=F.col("payment_type") != 0,
                                broadcast_parent=True)
    return bad.select("source_file", "tpep_pickup_datetime", "PULocationID")


RELATIONSHIPS_WHERE_SQL = """
SELECT source_file, tpep_pickup_datetime, PULocationID FROM yellow_tripdata y
WHERE payment_type <> 0 AND PULocationID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = y.PULocationID)
"""


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand series rows not one hour after the previous row of their group."""
    mart = hourly_demand(unified_trips_of(spark, data_dir, sides=("pickup",)))
    series = mart.select("pickup_zone", "pickup_borough", "service_type",
                         hour_timestamp(F.col("pickup_date"), F.col("pickup_hour")).alias("ts"))
    bad = Q.sequential_values(series, "ts", 1, "HOUR", ["pickup_zone", "pickup_borough", "service_type"])
    return bad.select("pickup_zone", "pickup_borough", "service_type", "ts",
                      F.col("previous_value").alias("previous_ts"))


SEQUENTIAL_VALUES_SQL = D.SEQUENTIAL_HOURS_SQL


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pickup second, DOLocationID) combinations held by more than one yellow row."""
    y = read_landed(spark, data_dir, "yellow")
    return Q.unique_combination(y, [whole_seconds(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
                                    "DOLocationID"])


UNIQUE_COMBINATION_SQL = """
SELECT date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime, DOLocationID, COUNT(*) AS n
FROM yellow_tripdata GROUP BY 1, 2 HAVING COUNT(*) > 1
"""


def check_not_null_unique_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing basic tests: null zone ids, repeated zone ids, payment types outside 0..6."""
    zones = read_zones(spark, data_dir)
    y = read_landed(spark, data_dir, "yellow")
    nulls = Q.not_null(zones, "locationid").agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("not_null_locationid").alias("test"), "failures")
    dupes = Q.unique_combination(zones, ["locationid"]).agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("unique_locationid").alias("test"), "failures")
    accepted = Q.accepted_values(y, "payment_type", list(range(7))).agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("accepted_payment_type").alias("test"), "failures")
    return nulls.unionByName(dupes).unionByName(accepted).where(F.col("failures") > 0)


NOT_NULL_UNIQUE_ACCEPTED_SQL = """
SELECT * FROM (
  SELECT 'not_null_locationid' AS test, COUNT(*) AS failures FROM taxi_zones WHERE locationid IS NULL
  UNION ALL
  SELECT 'unique_locationid', COUNT(*) FROM (SELECT locationid FROM taxi_zones GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'accepted_payment_type', COUNT(*) FROM yellow_tripdata WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)
) WHERE failures > 0
"""


def check_assert_equal(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """Yellow rows whose rounded total differs from the rounded sum of its parts."""
    y = read_landed(spark, data_dir, "yellow")
    framed = y.select("source_file", F.bround("total_amount", 2).alias("actual"),
                      F.bround(yellow_parts_sum(), 2).alias("expected"))
    return Q.assert_equal(framed, F.col("actual"), F.col("expected"), null_safe)


ASSERT_EQUAL_SQL = """
SELECT * FROM (
  SELECT source_file, round_even(total_amount, 2) AS actual,
         round_even(fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                    + congestion_surcharge + Airport_fee + coalesce(cbd_congestion_fee, 0), 2) AS expected
  FROM yellow_tripdata)
WHERE actual <> expected
"""


def check_columns_match_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed column names versus the batch column set of each service (plus source_file)."""
    rows = []
    for service in ("yellow", "green"):
        landed = spark.read.parquet(f"{data_dir.rstrip('/')}/{service}_tripdata.parquet")
        batch = [f.name for f in schemas.SERVICES[service][1].fields if f.name not in ("file_name", "ingest_time")]
        missing, extra = Q.columns_match_set(landed.columns, batch + ["source_file"])
        rows += [(f"{service}_tripdata", c, "missing") for c in missing]
        rows += [(f"{service}_tripdata", c, "extra") for c in extra]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def _columns_match_sql() -> str:
    parts = []
    for service in ("yellow", "green"):
        names = [f.name for f in schemas.SERVICES[service][1].fields if f.name not in ("file_name", "ingest_time")]
        expected = ", ".join(f"('{n}')" for n in names + ["source_file"])
        table = f"{service}_tripdata"
        parts.append(f"""
SELECT '{table}' AS table_name, e.n AS column_name, 'missing' AS status
FROM (VALUES {expected}) e(n)
WHERE lower(e.n) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = '{table}')
UNION ALL
SELECT '{table}', column_name, 'extra' FROM information_schema.columns
WHERE table_name = '{table}' AND lower(column_name) NOT IN (SELECT lower(n) FROM (VALUES {expected}) e(n))""")
    return "\nUNION ALL\n".join(parts)


COLUMNS_MATCH_SET_SQL = _columns_match_sql()


#: Row-level checks of the yellow feed run together in one scan.
def _yellow_row_checks() -> dict:
    return {
        "accepted_range_trip_distance": ~(F.col("trip_distance") >= 0) | ~(F.col("trip_distance") <= 500),
        "expression_total_amount": ~total_matches_parts(),
        "relationships_pickup_zone": (F.col("payment_type") != 0) & F.col("PULocationID").isNotNull()
        & F.col("_zone_known").isNull(),
        "valid_trip": ~valid_trip_expression(),
        "negative_fare": F.col("fare_amount") < 0,
    }


def trip_quality_check_summary(spark: SparkSession, data_dir: str, warn_after: int = 0,
                               error_after: int = 0, where: dict | None = None) -> DataFrame:
    """Run the yellow row-level checks in one scan, write failing rows, summarise failures.

    The zone lookup is joined by broadcast, so every check is row-local; each row
    carries the names of the checks it fails, failing rows are written once
    (partitioned by check) and the summary counts them. ``where`` maps a check
    name to a filter applied to that check only.
    """
    y = read_landed(spark, data_dir, "yellow")
    zone_ids = broadcast_if_small(read_zones(spark, data_dir).select(F.col("locationid").alias("_zone_known")))
    rows = y.join(zone_ids, y["PULocationID"] == zone_ids["_zone_known"], "left")
    checks = _yellow_row_checks()
    flags = []
    for name, failing in checks.items():
        cond = F.coalesce(failing, F.lit(False))
        if where and name in where:
            cond = cond & F.coalesce(F.expr(where[name]) if isinstance(where[name], str) else where[name],
                                     F.lit(False))
        flags.append(F.when(cond, F.lit(name)))
    failed = (rows.withColumn("check_name", F.explode(F.array_compact(F.array(*flags))))
              .drop("_zone_known"))
    path = run_folder(spark, "trip_quality_failures")
    failed.write.mode("overwrite").partitionBy("check_name").parquet(path)
    stored = spark.read.schema(failed.schema).parquet(path)  # without a failed row there is no file to infer from
    counts = stored.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    names = spark.createDataFrame([(n,) for n in checks], "check_name string")
    full = names.join(counts, "check_name", "left").fillna(0, ["failures"])
    return Q.summarize(full, warn_after, error_after)


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: landed yellow rows versus rows the ingest loaded; failures sum the differences."""
    ingested = elt.ingest_yellow_trip_files(spark, data_dir)
    return Q.equal_rowcount(read_landed(spark, data_dir, "yellow"), ingested, "source_file", "file_name",
                            key_name="file")


EQUAL_ROWCOUNT_SQL = """
WITH l AS (SELECT source_file AS file, COUNT(*) AS n FROM yellow_tripdata GROUP BY 1),
     r AS (SELECT source_file AS file, COUNT(*) AS n FROM yellow_tripdata
           WHERE source_file NOT IN (SELECT file_name FROM ingest_ledger) GROUP BY 1),
     j AS (SELECT coalesce(l.file, r.file) AS file, coalesce(l.n, 0) AS n_left, coalesce(r.n, 0) AS n_right,
                  coalesce(abs(l.n - r.n), 0) AS diff
           FROM l FULL OUTER JOIN r ON l.file = r.file)
SELECT file, n_left, n_right, diff, CAST(SUM(diff) OVER () AS BIGINT) AS failures FROM j
"""

#: Columns compared between the staged yellow rows and the deduplicated records.
EQUALITY_COLUMNS = ["pickup_datetime", "pickup_location_id", "dropoff_location_id", "total_amount"]


def check_table_equality(spark: SparkSession, data_dir: str, precision: int = 2) -> DataFrame:
    """Distinct rows found in only one of: staged yellow trips, deduplicated yellow records."""
    staged = trips.stage_landed(read_landed(spark, data_dir, "yellow"), "yellow")
    deduped = latest_trip_versions(read_landed(spark, data_dir, "yellow")).select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"), F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"), "total_amount")
    return Q.equality(staged.select(*EQUALITY_COLUMNS), deduped, EQUALITY_COLUMNS, precision)


TABLE_EQUALITY_SQL = """
WITH l AS (SELECT DISTINCT date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
                  PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
                  round_even(CAST(CAST(total_amount AS FLOAT) AS DOUBLE), 2) AS total_amount
           FROM yellow_tripdata),
     d AS (SELECT * FROM (SELECT *, row_number() OVER (
                  PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
                  ORDER BY source_file DESC NULLS LAST, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST) rn
                  FROM yellow_tripdata) WHERE rn = 1),
     r AS (SELECT DISTINCT tpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id,
                  DOLocationID AS dropoff_location_id, round_even(total_amount, 2) AS total_amount FROM d)
SELECT 'left' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""

#: Rank accuracy of the approximate median: 1 / accuracy of the rows (0.1 %).
MEDIAN_ACCURACY = 1000


def approx_median_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trip duration per pickup zone, borough and service (nulls are groups).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built map-side
    and merged after the shuffle, so a zone with a large share of trips costs one
    sketch per task, never a sort of all its rows.
    """
    unified = unified_trips_of(spark, data_dir, sides=("pickup",)).where(F.col("trip_duration_minutes").isNotNull())
    return unified.groupBy("pickup_zone", "pickup_borough", "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration_minutes", 0.5, MEDIAN_ACCURACY).alias("median_minutes"))


#: Columns that identify a trip record across monthly files (re-sends repeat them).
RESEND_KEY = ["VendorID", "pickup", "PULocationID", "DOLocationID"]


def landing_quality(landed: DataFrame, pickup: str) -> DataFrame:
    """Per landed file: rows, pickups before the file's month, clock-error pickups, exact
    repeats within the file, and trips re-sent from an earlier file.

    A file's month is the 'yyyy-MM' in its name. Clock errors are pickups more than two
    days before that month or more than three days after it. A repeat is a row equal to an
    earlier row of the same file (all columns); a re-send is a row whose (vendor, pickup,
    zones) key appears in an earlier-named file of the same service. Every count is a hash
    aggregation; the re-send test joins each row to the first file of its key.
    """
    df = landed.withColumn("pickup", F.col(pickup))
    month_start = F.to_timestamp(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    next_month = F.add_months(month_start, 1).cast("timestamp")
    early = F.col("pickup") < month_start
    clock = (F.col("pickup") < month_start - F.expr("interval 2 days")) | (
        F.col("pickup") >= next_month + F.expr("interval 3 days"))
    first_file = df.groupBy(*RESEND_KEY).agg(F.min("source_file").alias("_first_file"))
    tagged = df.join(first_file, RESEND_KEY, "left")
    resent = F.col("source_file") > F.col("_first_file")
    per_file = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(early).alias("before_month_rows"),
        F.count_if(clock).alias("clock_error_rows"), F.count_if(resent).alias("resent_rows"))
    all_cols = [c for c in landed.columns]
    dupes = (landed.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
             .groupBy("source_file").agg(F.sum(F.col("_n") - 1).alias("repeated_rows")))
    return per_file.join(dupes, "source_file", "left").select(
        "source_file", "rows", "before_month_rows", "clock_error_rows",
        F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"), "resent_rows")


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-quality counts of every yellow and green monthly file."""
    parts = []
    for service, (_, _, pickup, _) in schemas.SERVICES.items():
        parts.append(landing_quality(read_landed(spark, data_dir, service), pickup))
    return parts[0].unionByName(parts[1])


def _landing_quality_sql(table: str, pickup: str) -> str:
    return f"""
SELECT * FROM (
  WITH t AS (SELECT *, {pickup} AS pickup,
                    CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS TIMESTAMP) AS ms
             FROM {table}),
  f AS (SELECT VendorID, pickup, PULocationID, DOLocationID, min(source_file) AS first_file FROM t GROUP BY 1, 2, 3, 4),
  d AS (SELECT a.source_file, a.n - b.n AS repeated_rows
        FROM (SELECT source_file, COUNT(*) AS n FROM {table} GROUP BY 1) a
        JOIN (SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) b
          ON a.source_file = b.source_file)
  SELECT t.source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE t.pickup < ms) AS before_month_rows,
         COUNT(*) FILTER (WHERE t.pickup < ms - INTERVAL 2 DAY OR t.pickup >= ms + INTERVAL 1 MONTH + INTERVAL 3 DAY)
           AS clock_error_rows,
         CAST(coalesce(max(d.repeated_rows), 0) AS BIGINT) AS repeated_rows,
         COUNT(*) FILTER (WHERE t.source_file > f.first_file) AS resent_rows
  FROM t LEFT JOIN f ON t.VendorID IS NOT DISTINCT FROM f.VendorID AND t.pickup = f.pickup
       AND t.PULocationID = f.PULocationID AND t.DOLocationID = f.DOLocationID
  LEFT JOIN d ON d.source_file = t.source_file
  GROUP BY t.source_file)
"""


LANDING_QUALITY_SQL = (_landing_quality_sql("yellow_tripdata", "tpep_pickup_datetime") + "\nUNION ALL\n"
                       + _landing_quality_sql("green_tripdata", "lpep_pickup_datetime"))
