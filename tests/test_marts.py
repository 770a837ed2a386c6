import pytest

from fareflow.plans import trips
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql,abs_tol", [
    (trips.daily_taxi_performance_mart, trips.DAILY_TAXI_PERFORMANCE_SQL, 1e-6),
    (trips.hourly_demand_mart, trips.HOURLY_DEMAND_SQL, 1e-6),
    # Values rounded to cents may differ by one cent at an exact half (binary vs decimal tie).
    (trips.trip_location_network_mart, trips.LOCATION_NETWORK_SQL, 0.0100001),
])
def test_mart_matches_sql(spark, sf001, job, sql, abs_tol):
    n = assert_same_rows(job(spark, sf001), sql, sf001, rel_tol=1e-9, abs_tol=abs_tol)
    assert n > 0


def test_unified_keeps_every_row_and_unmatched_zones(spark, sf001):
    unified = trips.unify_trips_with_zones(spark, sf001, run_time="2025-09-01 00:00:00")
    landed = spark.read.parquet(f"{sf001}/yellow_tripdata.parquet").count() + \
        spark.read.parquet(f"{sf001}/green_tripdata.parquet").count()
    assert unified.count() == landed
    assert unified.columns == trips.UNIFIED_COLUMNS
    unmatched = unified.where("pickup_location_id in (0, 266)").where("pickup_zone is null").count()
    assert unmatched == unified.where("pickup_location_id in (0, 266)").count()


def test_approx_median_rank_error_within_one_percent(spark, sf001):
    from fareflow.plans import checks
    from tests.compare import duckdb_rows
    got = checks.approx_median_trip_duration(spark, sf001).collect()
    _, durations = duckdb_rows("WITH " + trips.UNIFIED_TRIPS_CTE_SQL + """
        SELECT pickup_zone, pickup_borough, service_type, list(trip_duration_minutes) FROM unified
        WHERE trip_duration_minutes IS NOT NULL GROUP BY 1, 2, 3""", sf001)
    by_group = {(z, b, s): sorted(v) for z, b, s, v in durations}
    assert len(got) == len(by_group)
    for r in got:
        values = by_group[(r.pickup_zone, r.pickup_borough, r.service_type)]
        n = len(values)
        assert r.trips == n
        below = sum(v < r.median_minutes for v in values)
        at_most = sum(v <= r.median_minutes for v in values)
        middle = (n + 1) / 2
        assert below - 0.01 * n - 1 <= middle <= at_most + 0.01 * n + 1


RUN_TIME_COLUMNS = {"ingest_time", "dbt_loaded_at"}


@pytest.mark.parametrize("job,sql,columns", [
    (trips.stage_yellow_trips, trips.STAGED_YELLOW_SQL, trips.STAGED_YELLOW_COLUMNS),
    (trips.stage_green_trips, trips.STAGED_GREEN_SQL, trips.STAGED_GREEN_COLUMNS),
    (trips.unify_trips_with_zones, trips.UNIFIED_SQL, trips.UNIFIED_COLUMNS),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staged_rows_match_sql(spark, data_root, folder, job, sql, columns):
    import os
    data_dir = os.path.join(data_root, folder)
    df = job(spark, data_dir, run_time="2025-09-01 00:00:00")
    assert df.columns == columns
    assert df.where("ingest_time != timestamp'2025-09-01 00:00:00'").count() == 0
    assert_same_rows(df, sql, data_dir, only=[c for c in columns if c not in RUN_TIME_COLUMNS])


def test_quality_summary_counts_equal_individual_checks(spark, sf001):
    from fareflow.plans import checks, toolkit
    summary = {r.check_name: r for r in checks.trip_quality_check_summary(spark, sf001).collect()}
    expected = {
        "accepted_range_trip_distance": checks.check_accepted_range(spark, sf001).count(),
        "expression_total_amount": checks.check_expression_is_true(spark, sf001).count(),
        "relationships_pickup_zone": checks.check_relationships_where(spark, sf001).count(),
        "valid_trip": toolkit.valid_trip_flag(spark, sf001).where("is_valid_trip = false").count(),
        "negative_fare": spark.read.parquet(f"{sf001}/yellow_tripdata.parquet").where("fare_amount < 0").count(),
    }
    assert {k: v.failures for k, v in summary.items()} == expected
    assert all(v.should_warn == (v.failures > 0) and v.should_error == (v.failures > 0) for v in summary.values())
    relaxed = checks.trip_quality_check_summary(spark, sf001, warn_after=10 ** 9, error_after=10 ** 9,
                                                where={"negative_fare": "payment_type = 2"})
    rows = {r.check_name: r for r in relaxed.collect()}
    assert not any(r.should_warn or r.should_error for r in rows.values())
    assert rows["negative_fare"].failures == spark.read.parquet(f"{sf001}/yellow_tripdata.parquet").where(
        "fare_amount < 0 and payment_type = 2").count()
