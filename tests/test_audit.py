"""Audits, the quality gate and route summaries on small made-up rows and on a sample folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.operators import compare
from fareflow.plans import audit, elt, gate, routes
from fareflow.session import run_folder
from fareflow.sources import ingest
from fareflow.sources.snapshots import latest
from fareflow.sources.tables import read_landed, read_ledger
from tests.compare import duckdb_rows


def test_only_changed_files_are_reported_with_their_rows(spark):
    schema = "source_file string, a int, b string"
    stored = [("x", 1, None), ("x", 1, None), ("x", 1, None), ("x", None, "1"), ("same", 1, "s"), ("same", 2, None), ("gone", 5, "g")]
    published = [("same", 2, None), ("same", 1, "s"), ("x", None, "1"), ("x", 1, None), ("x", 7, "n"), ("new", 6, "f")]
    folder = run_folder(spark, "test_republished")
    found = audit.republished_files(spark.createDataFrame(stored, schema), spark.createDataFrame(published, schema), folder)
    assert {tuple(r) for r in found.collect()} == {("x", 4, 3, 2, 1), ("gone", 1, 0, 1, 0), ("new", 0, 1, 0, 1)}
    rows = sorted(map(str, (tuple(r) for r in spark.read.parquet(f"{folder}/rows").collect())))
    assert rows == sorted(map(str, [("x", 1, None, "removed")] * 2 + [("x", 7, "n", "added"), ("gone", 5, "g", "removed"), ("new", 6, "f", "added")]))


def test_digests_tell_nulls_by_their_place(spark):
    one, other = (spark.createDataFrame([(1, *row)], "p int, a int, b int") for row in ((5, None), (None, 5)))
    assert compare.changed_parts(one, other, ["p"]).count() == 1
    assert compare.changed_parts(one, one, ["p"]).isEmpty()


def test_held_files_stay_pending_and_invalid_trips_are_kept_once(spark, sf001):
    landed, ledger = read_landed(spark, sf001, "yellow"), read_ledger(spark, sf001)
    tables = elt.with_ledger(latest(spark, run_folder(spark, "test_gate")), ledger)
    _, report = gate.load_through_gate(tables, landed, "yellow", dt.datetime(2025, 9, 1))
    shares = sorted(r.rows_invalid / r.rows_read for r in report.collect())
    share = shares[len(shares) // 2]  # holds some files back and not others
    tables, report = gate.load_through_gate(tables, landed, "yellow", dt.datetime(2025, 9, 1), share)
    first = {r.file_name: r for r in report.collect()}
    assert {r.status for r in first.values()} == {"held", "loaded"}
    assert ingest.read_batch(tables, "yellow").count() == sum(r.rows_loaded for r in first.values())
    again, report = gate.load_through_gate(tables, landed, "yellow", dt.datetime(2025, 9, 2), share)
    assert {r.file_name: r for r in report.collect()} == {name: r for name, r in first.items() if r.status == "held"}
    assert ingest.read_batch(again, "yellow").count() == ingest.read_batch(tables, "yellow").count()
    aside = again.read(gate.quarantine_table("yellow"))
    assert aside.count() == sum(r.rows_invalid for r in first.values())
    assert aside.where(F.array_contains("failed", "fare") & ~(F.col("fare_amount") <= 0)).isEmpty()


def test_ingest_counts_failures_as_it_writes(spark, sf0001):
    result = elt.ingest_files(latest(spark, run_folder(spark, "test_observed")), read_landed(spark, sf0001, "yellow"), "yellow", dt.datetime(2025, 9, 1))
    batch = ingest.read_batch(result.tables, "yellow")
    expected = {name: batch.where(~check).count() for name, check in ingest.row_checks("yellow").items()}
    assert result.checks == {"rows": batch.count(), **expected} and expected["negative_total"] > 0
    again = elt.ingest_files(result.tables, read_landed(spark, sf0001, "yellow"), "yellow", dt.datetime(2025, 9, 1))
    assert not any(again.checks.values())


def test_routes_of_any_range(spark, sf001):
    found = {(r.from_month, r.to_month, r.service_type): r for r in routes.distinct_routes_by_month_range(spark, sf001).collect()}
    assert len(found) == 44 * 45 // 2 * 3
    _, rows = duckdb_rows(routes.ROUTES_SQL, sf001)
    assert len(rows) == 9
    for *key, trips, distinct in rows:
        got = found[tuple(key)]
        assert got.trips == trips and got.distinct_routes == pytest.approx(distinct, rel=0.05, abs=1), key


def test_a_month_without_trips_has_no_routes(spark):
    trips = spark.createDataFrame([("2024-01-05", "A", None, "yellow_trip"), ("2024-01-06", None, "A", "yellow_trip"), ("2024-03-05", "A", None, "green_trip")],
                                  "day string, pickup_zone string, dropoff_zone string, service_type string")
    trips = trips.select("*", F.col("day").cast("timestamp").alias("pickup_datetime"), F.lit(1.0).alias("trip_distance"), F.lit(1.0).alias("total_amount"))
    tables = latest(spark, run_folder(spark, "test_routes"))
    tables = routes.summarise_months(routes.summarise_months(tables, trips), trips.where("day < '2024-02-01'"))
    found = {(str(r.from_month)[5:7], str(r.to_month)[5:7], r.service_type): (r.trips, r.distinct_routes)
             for r in routes.routes_by_range(tables, "2024-01", "2024-03").collect()}
    assert found["01", "01", "all"] == (2, 2) and found["02", "02", "all"] == (0, 0) and found["01", "03", "all"] == (3, 2)
    assert found["01", "03", "green_trip"] == (1, 1) and len(found) == 18
