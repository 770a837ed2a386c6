"""Hourly demand series and model features.

The training series starts from the hourly demand mart: a date range and optional
partial group tuples select rows, groups with a null key or fewer than
``min_hours`` observed hours are dropped, and the kept groups are expanded to one
global hourly grid whose missing hours are filled by exponential smoothing.
Features (group mean, calendar, lags, cyclical encodings), the time split and
the category codes are plain column expressions and windows on that series.

Every window here is partitioned by the series key; a series has at most one row
per hour of the requested range, so window partitions are bounded by the range,
not by trip volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.calendar import (cyclical, half_turn_sine, hour_timestamp, is_rush_hour, time_of_day,
                                         weekday_monday0)
from fareflow.operators import timeseries as TS
from fareflow.operators.ordering import with_global_position
from fareflow.plans.trips import UNIFIED_TRIPS_CTE_SQL, hourly_demand, unified_trips_of
from fareflow.session import broadcast_if_small, cut_lineage, timestamp_literal

GROUP_KEYS = ["pickup_zone", "pickup_borough", "service_type"]
START_DATE = "2022-01-01"
END_DATE = "2025-08-31"
#: 75 % of the 32,136 hours from START_DATE to END_DATE.
MIN_HOURS = 24102
EWMA_SPAN = 24
LAGS = [24, 168]
ROLLING_WINDOWS = [3, 6, 9, 12, 15, 18, 21, 24, 168]
TEST_MONTHS = 8
CATEGORICAL = ["group_id", "time_of_day"]
FEATURES = ["group_mean_trips", "hour", "dayofweek", "dayofmonth", "is_weekend", "is_rush_hour", "time_of_day",
            "lag_24h", "lag_168h", "hour_sin", "hour_cos", "dayofweek_sin", "dayofweek_cos", "is_weekend_sin",
            "is_weekend_cos", "is_rush_hour_sin", "is_rush_hour_cos", "group_id"]


def group_id(zone, borough, service):
    """zone_borough_service joined by '_', every ' ' and '/' then replaced by '_'.

    A null part prints as 'None', like the text form of a missing value.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("None")) for c in (zone, borough, service)]
    return F.translate(F.concat_ws("_", *parts), " /", "__")


def demand_mart_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand(unified_trips_of(spark, data_dir, sides=("pickup",)))


def with_ts(mart: DataFrame) -> DataFrame:
    return mart.withColumn("pickup_datetime", hour_timestamp(F.col("pickup_date"), F.col("pickup_hour")))


def training_series(mart: DataFrame, start_date: str = START_DATE, end_date: str = END_DATE,
                    groups: list[tuple] | None = None, min_hours: int = MIN_HOURS) -> DataFrame:
    """Ranged rows of well-observed groups on a dense global hourly grid, gaps EWMA-filled."""
    ranged = mart.where(F.col("pickup_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
    ranged = TS.group_filter(ranged, GROUP_KEYS, groups)
    # Counted, measured and smoothed in turn: stored, so that the trips are read once.
    kept, _ = TS.keep_well_observed(cut_lineage(ranged), GROUP_KEYS, min_hours)
    filled = TS.ewma_fill(with_ts(kept), GROUP_KEYS, "pickup_datetime", "total_trips", "filled", EWMA_SPAN)
    return filled.select(group_id(F.col("pickup_zone"), F.col("pickup_borough"), F.col("service_type"))
                         .alias("group_id"), *GROUP_KEYS, "pickup_datetime",
                         F.col("filled").alias("total_trips"))


def calendar_features(series: DataFrame) -> DataFrame:
    """hour, dayofweek (Mon=0), dayofmonth, weekend and rush flags, time of day, cyclical pairs."""
    ts = F.col("pickup_datetime")
    hour = F.hour(ts)
    dow = weekday_monday0(ts)
    weekend = dow.isin(5, 6)
    rush = is_rush_hour(hour)
    hour_sin, hour_cos = cyclical(hour, 24)
    dow_sin, dow_cos = cyclical(dow, 7)
    return series.select(
        "*", hour.alias("hour"), dow.alias("dayofweek"), F.dayofmonth(ts).alias("dayofmonth"),
        weekend.alias("is_weekend"), rush.alias("is_rush_hour"), time_of_day(hour).alias("time_of_day"),
        hour_sin.alias("hour_sin"), hour_cos.alias("hour_cos"), dow_sin.alias("dayofweek_sin"),
        dow_cos.alias("dayofweek_cos"), half_turn_sine(weekend).alias("is_weekend_sin"),
        half_turn_sine(weekend).alias("is_weekend_cos"), half_turn_sine(rush).alias("is_rush_hour_sin"),
        half_turn_sine(rush).alias("is_rush_hour_cos"))


def with_group_mean(series: DataFrame, until=None) -> DataFrame:
    """group_mean_trips = mean total_trips of the group.

    By default over the whole range (before any split), which lets test hours into
    the feature; with ``until`` (the split cutoff) only hours up to it count.
    """
    value = F.col("total_trips").cast("double")
    if until is not None:
        value = F.when(F.col("pickup_datetime") <= F.lit(until), value)
    return series.withColumn("group_mean_trips", F.avg(value).over(Window.partitionBy("group_id")))


def feature_matrix(series: DataFrame, leak_free: bool = False, test_months: int = TEST_MONTHS) -> DataFrame:
    """Model features and target; no nulls remain.

    ``leak_free`` computes the group mean from training hours only.
    """
    until = split_cutoff(series, test_months) if leak_free else None
    feats = TS.lag_features(with_group_mean(series, until), ["group_id"], "pickup_datetime", "total_trips", LAGS)
    feats = calendar_features(feats)
    return feats.select("group_id", "pickup_datetime", "total_trips", "group_mean_trips", "hour", "dayofweek",
                        "dayofmonth", "is_weekend", "is_rush_hour", "time_of_day", "lag_24h", "lag_168h",
                        "hour_sin", "hour_cos", "dayofweek_sin", "dayofweek_cos", "is_weekend_sin",
                        "is_weekend_cos", "is_rush_hour_sin", "is_rush_hour_cos")


def split_cutoff(frame: DataFrame, test_months: int = TEST_MONTHS) -> dt.datetime | None:
    """Midnight of the last day minus ``test_months`` calendar months (month-end clamped)."""
    row = frame.agg(F.add_months(F.to_date(F.max("pickup_datetime")), -test_months).alias("c")).first()
    return None if row["c"] is None else dt.datetime.combine(row["c"], dt.time())


def with_split(frame: DataFrame, test_months: int = TEST_MONTHS) -> DataFrame:
    cutoff = split_cutoff(frame, test_months)
    if cutoff is None:
        return frame.withColumn("split", F.lit(None).cast("string"))
    return frame.withColumn("split", F.when(F.col("pickup_datetime") <= timestamp_literal(cutoff), "train").otherwise("test"))


def clean_category(c):
    """lower(trim(v)), 'nan' -> 'unknown'."""
    v = F.lower(F.trim(c))
    return F.when(v == "nan", F.lit("unknown")).otherwise(v)


def fit_dictionary(train: DataFrame, column: str) -> DataFrame:
    """Sorted distinct cleaned values with 0-based codes (value, code)."""
    values = train.select(clean_category(F.col(column)).alias("value")).where(F.col("value").isNotNull()).distinct()
    return with_global_position(values, [F.col("value").asc()], "code", start=0).select(
        "value", F.col("code").cast("int").alias("code"))


def encode(frame: DataFrame, column: str, dictionary: DataFrame, out: str) -> DataFrame:
    """Code of the cleaned value; unseen values use 'unknown', null when that is absent too."""
    unknown = dictionary.where(F.col("value") == "unknown").select("code").first()
    fallback = F.lit(unknown["code"] if unknown else None).cast("int")
    d = broadcast_if_small(dictionary.select(F.col("value").alias("_v"), F.col("code").alias("_c")))
    known = frame.withColumn("_v", clean_category(F.col(column))).join(d, "_v", "left")
    return known.withColumn(out, F.coalesce(F.col("_c"), fallback)).drop("_v", "_c")


def encode_categories(frame_with_split: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit dictionaries of group_id and time_of_day on train rows; encode all rows."""
    values = cut_lineage(frame_with_split.where(F.col("split") == "train").select(*CATEGORICAL).distinct())
    dictionaries = {c: fit_dictionary(values, c) for c in CATEGORICAL}
    out = frame_with_split
    for c in CATEGORICAL:
        out = encode(out, c, dictionaries[c], f"{c}_code")
    return out, dictionaries


def seasonal_naive_mae(series_with_split: DataFrame, hours: int = 168) -> DataFrame:
    """MAE per split of predicting each hour by the same group's value ``hours`` earlier."""
    scored = TS.value_hours_before(series_with_split, ["group_id"], "pickup_datetime", "total_trips", hours,
                                   "_naive").where(F.col("_naive").isNotNull())
    errors = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                         F.avg(F.abs(F.col("total_trips") - F.col("_naive"))).alias("mae"))
    splits = series_with_split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return splits.join(errors, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.col("mae").cast("double"))


def fallback_last_24h(series: DataFrame, n: int = 24) -> DataFrame:
    """Integer mean of each group's ``n`` latest values and its last hour."""
    w = Window.partitionBy("group_id").orderBy(F.desc("pickup_datetime"))
    latest = series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return latest.groupBy("group_id").agg(
        F.max("pickup_datetime").alias("history_end"),
        F.coalesce(F.avg("total_trips"), F.lit(0.0)).cast("long").alias("fallback"))


# ---------------------------------------------------------------- jobs over a folder of tables


def demand_training_series(spark: SparkSession, data_dir: str, start_date: str = START_DATE,
                           end_date: str = END_DATE, groups: list[tuple] | None = None,
                           min_hours: int = MIN_HOURS) -> DataFrame:
    """Training series of well-observed demand groups on a dense, EWMA-filled hourly grid."""
    return training_series(demand_mart_of(spark, data_dir), start_date, end_date, groups, min_hours)


def low_volume_group_filter(spark: SparkSession, data_dir: str, min_hours: int = MIN_HOURS) -> DataFrame:
    """Demand groups (no null key) with at least ``min_hours`` mart rows."""
    _, kept = TS.keep_well_observed(demand_mart_of(spark, data_dir), GROUP_KEYS, min_hours)
    return kept


def top_groups_by_observed_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` demand groups with the most observed hours, ranked 1..k."""
    mart = demand_mart_of(spark, data_dir)
    non_null = mart.where(" AND ".join(f"{c} IS NOT NULL" for c in GROUP_KEYS))
    counts = non_null.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("hours"))
    order = [F.desc("hours"), *[F.asc(c) for c in GROUP_KEYS]]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *GROUP_KEYS, "hours")


def densify_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every demand group (no null key) on the global hourly range; unobserved hours null."""
    mart = demand_mart_of(spark, data_dir).where(" AND ".join(f"{c} IS NOT NULL" for c in GROUP_KEYS))
    return TS.densify(with_ts(mart), GROUP_KEYS, "pickup_datetime", "total_trips")


def ewma_fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The densified demand series with unobserved hours EWMA-filled and truncated."""
    mart = demand_mart_of(spark, data_dir).where(" AND ".join(f"{c} IS NOT NULL" for c in GROUP_KEYS))
    filled = TS.ewma_fill(with_ts(mart), GROUP_KEYS, "pickup_datetime", "total_trips", "filled_trips", EWMA_SPAN)
    return filled.select(*GROUP_KEYS, "pickup_datetime", "filled_trips")


def lag_features_with_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 h and 168 h lags of the training series, training-mode fill."""
    series = demand_training_series(spark, data_dir)
    lagged = TS.lag_features(series, ["group_id"], "pickup_datetime", "total_trips", LAGS)
    return lagged.select("group_id", "pickup_datetime", "total_trips", "lag_24h", "lag_168h")


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing rolling means of the training series for 3..168 hours."""
    series = demand_training_series(spark, data_dir)
    rolled = TS.rolling_means(series, ["group_id"], "pickup_datetime", "total_trips", ROLLING_WINDOWS)
    return rolled.select("group_id", "pickup_datetime", *[f"rolling_mean_{w}" for w in ROLLING_WINDOWS])


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted EMAs of the training series for spans 3..168."""
    series = demand_training_series(spark, data_dir)
    emas = TS.ema_features(series, ["group_id"], "pickup_datetime", "total_trips", ROLLING_WINDOWS)
    return emas.select("group_id", "pickup_datetime", *[f"ema_{w}" for w in ROLLING_WINDOWS])


def calendar_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, rush-hour, time-of-day and cyclical columns of the training series."""
    feats = calendar_features(demand_training_series(spark, data_dir))
    return feats.select("group_id", "pickup_datetime", "hour", "dayofweek", "dayofmonth", "is_weekend",
                        "is_rush_hour", "time_of_day", "hour_sin", "hour_cos", "dayofweek_sin", "dayofweek_cos",
                        "is_weekend_sin", "is_weekend_cos", "is_rush_hour_sin", "is_rush_hour_cos")


def demand_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature matrix of the training series."""
    return feature_matrix(demand_training_series(spark, data_dir))


def demand_train_test_split(spark: SparkSession, data_dir: str, test_months: int = TEST_MONTHS) -> DataFrame:
    """train/test label of each feature-matrix row."""
    return with_split(demand_feature_matrix(spark, data_dir), test_months).select(
        "group_id", "pickup_datetime", "split")


def encode_demand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-fitted codes of group_id and time_of_day for every feature-matrix row."""
    series = cut_lineage(demand_training_series(spark, data_dir))
    encoded, _ = encode_categories(with_split(feature_matrix(series)))
    return encoded.select("group_id", "pickup_datetime", "split", "group_id_code", "time_of_day_code")


def seasonal_naive_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive (one week earlier) MAE per split of the training series."""
    return seasonal_naive_mae(with_split(demand_training_series(spark, data_dir)))


def fallback_forecast_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of each group's last 24 history values."""
    return fallback_last_24h(demand_training_series(spark, data_dir))


# ---------------------------------------------------------------- equivalent SQL (DuckDB), used to check the jobs

#: The hourly demand mart as CTE ``mart`` (after the unified-trips CTEs).
DEMAND_MART_CTE_SQL = UNIFIED_TRIPS_CTE_SQL + """,
mart AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         pickup_zone, pickup_borough, service_type, COUNT(*) AS total_trips
  FROM unified GROUP BY 1, 2, 3, 4, 5
)
"""


def low_volume_group_sql(min_hours: int = MIN_HOURS) -> str:
    return "WITH " + DEMAND_MART_CTE_SQL + f"""
SELECT pickup_zone, pickup_borough, service_type, COUNT(*) AS hours FROM mart
WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL AND service_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= {int(min_hours)}
"""


LOW_VOLUME_GROUP_SQL = low_volume_group_sql()

TOP_GROUPS_SQL = "WITH " + DEMAND_MART_CTE_SQL + """,
counts AS (SELECT pickup_zone, pickup_borough, service_type, COUNT(*) AS hours FROM mart
           WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL AND service_type IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hours DESC, pickup_zone, pickup_borough, service_type) AS INTEGER) AS rank,
         pickup_zone, pickup_borough, service_type, hours FROM counts)
WHERE rank <= 10
"""

SEQUENTIAL_HOURS_SQL = "WITH " + DEMAND_MART_CTE_SQL + """,
s AS (SELECT pickup_zone, pickup_borough, service_type,
             CAST(pickup_date AS TIMESTAMP) + pickup_hour * INTERVAL 1 HOUR AS ts FROM mart),
l AS (SELECT *, lag(ts) OVER (PARTITION BY pickup_zone, pickup_borough, service_type ORDER BY ts) AS previous_ts
      FROM s)
SELECT * FROM l WHERE previous_ts IS NOT NULL AND ts <> previous_ts + INTERVAL 1 HOUR
"""
