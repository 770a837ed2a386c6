"""Upserts, ingests, reloads and mart upkeep on small made-up rows and on a sample folder."""

import collections
import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.operators.incremental import delete_insert, upsert, watermark
from fareflow.plans import checks, elt, marts, trips
from fareflow.session import run_folder, timestamp_literal
from fareflow.sources import ingest, landing, snapshots
from fareflow.sources.snapshots import latest
from fareflow.sources.tables import read_landed, read_ledger, read_zones

RUN_1, RUN_2 = dt.datetime(2025, 9, 1, 1), dt.datetime(2025, 9, 2)


def frame(spark, rows):
    return spark.createDataFrame(rows, "k int, ts string, v string").withColumn("ts", F.col("ts").cast("timestamp"))


def apply(tables, batch):
    return upsert(tables, "t", batch, ["k", "ts"], "ts")


def values(tables):
    return sorted(r.v for r in tables.read("t").collect())


def multiset(df):
    return collections.Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_delete_insert_semantics(spark):
    # Made-up target and batch rows: a re-sent key with two old versions, null keys, a repeat.
    target = frame(spark, [(1, "2024-01-01 00:00:00", "old"), (1, "2024-01-01 00:00:00", "old2"),
                           (None, "2024-01-02 00:00:00", "nullkey"), (2, "2024-01-03 00:00:00", "keep")])
    batch = frame(spark, [(1, "2024-01-01 00:00:00", "new"), (1, "2024-01-01 00:00:00", "new-dup"),
                          (None, "2024-01-02 00:00:00", "nullbatch")])
    expected = ["keep", "new", "new-dup", "nullbatch", "nullkey"]
    # All old rows of a re-sent key go; null keys never match; batch repeats stay.
    assert sorted(r.v for r in delete_insert(target, batch, ["k", "ts"]).collect()) == expected
    change = apply(apply(latest(spark, run_folder(spark, "test_upsert")), target).tables, batch)
    assert values(change.tables) == expected
    assert sorted(r.v for r in change.removed.collect()) == ["old", "old2"] and change.added.count() == 3


def test_upsert_repeats_without_effect_and_leaves_other_months_alone(spark):
    tables = latest(spark, run_folder(spark, "test_upsert"))
    tables = apply(tables, frame(spark, [(1, "2024-01-05 00:00:00", "a"), (1, None, "old")])).tables
    tables = apply(tables, frame(spark, [(2, "2025-01-05 00:00:00", "b")])).tables
    batch = frame(spark, [(3, "2025-01-06 00:00:00", "c"), (2, "2025-01-05 00:00:00", "b2"), (1, None, "new")])
    once = apply(tables, batch).tables
    twice = apply(once, batch).tables
    assert values(once) == ["a", "b2", "c", "new", "old"]  # rows without a time match nothing
    assert values(twice) == ["a", "b2", "c", "new", "new", "old"]
    assert twice.tables["t"]["folders"]["yyyymm=202401"] == tables.tables["t"]["folders"]["yyyymm=202401"]
    assert values(apply(tables, batch.limit(0)).tables) == values(tables)


def test_few_replaced_rows_are_found_without_shuffling_the_table(spark):
    tables = apply(latest(spark, run_folder(spark, "test_upsert")), frame(spark, [(k, "2024-01-05 00:00:00", "old") for k in range(50)])).tables
    change = apply(tables, frame(spark, [(k, "2024-01-05 00:00:00", "new") for k in range(49, 90)]))
    assert [tuple(r)[::2] for r in change.removed.select("k", "ts", "v").collect()] == [(49, "old")]
    assert collections.Counter(values(change.tables)) == {"old": 49, "new": 41}
    assert "Exchange hashpartitioning" not in change.removed._jdf.queryExecution().executedPlan().toString()


def test_months_are_written_without_sorting_the_rows(spark):
    rows = frame(spark, [(i, f"2024-{i % 12 + 1:02}-05 00:00:00", str(i)) for i in range(60)]).coalesce(1)
    tables = apply(latest(spark, run_folder(spark, "test_write")), rows).tables
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()  # plans are recorded a little later
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan and f"{tables.root}/t/" in plan]
    assert len(writes) == 1 and "Sort" not in writes[0]
    assert values(tables) == sorted(map(str, range(60))) and len(tables.tables["t"]["folders"]) == 12


def test_a_stopped_run_changes_nothing_and_readers_see_all_tables_change_at_once(spark, monkeypatch):
    root = run_folder(spark, "test_switch")
    first = frame(spark, [(1, "2024-01-05 00:00:00", "a"), (2, "2024-02-05 00:00:00", "b")])
    before = apply(latest(spark, root), first).tables
    before.with_parts(before.write(first, "other")).publish()
    draft = apply(latest(spark, root), frame(spark, [(1, "2024-01-05 00:00:00", "a2"), (2, "2024-02-05 00:00:00", "b2")])).tables
    draft = draft.with_parts(draft.write(first.limit(1), "other", None))
    with monkeypatch.context() as m:
        m.setattr(snapshots, "_put_version", lambda *args: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            draft.publish()
    assert values(latest(spark, root)) == ["a", "b"] and latest(spark, root).read("other").count() == 2
    draft.publish()
    assert values(latest(spark, root)) == ["a2", "b2"] and latest(spark, root).read("other").count() == 1
    with pytest.raises(RuntimeError):  # it builds on a state that is no longer the last one
        draft.publish()
    assert values(latest(spark, root)) == ["a2", "b2"]


def test_watermark_of_empty_target_is_epoch(spark):
    empty = spark.createDataFrame([], "ingest_time timestamp")
    assert watermark(empty, "ingest_time") == dt.datetime(1970, 1, 1)
    assert watermark(None, "ingest_time") == dt.datetime(1970, 1, 1)


def test_ingest_loads_pending_files_once(spark, sf001):
    tables = elt.with_ledger(latest(spark, run_folder(spark, "test_ingest")), read_ledger(spark, sf001))
    landed = read_landed(spark, sf001, "yellow")
    tables = elt.ingest_files(tables, landed, "yellow", RUN_1).tables
    listed = {r.file_name for r in read_ledger(spark, sf001).collect()}
    pending = landed.where(~F.col("source_file").isin(list(listed)))
    loaded = ingest.read_batch(tables, "yellow")
    assert loaded.count() == pending.count()
    assert loaded.where(F.col("ingest_time") != F.lit(RUN_1)).count() == 0
    again = elt.ingest_files(tables, landed, "yellow", RUN_2)
    assert again.appended.count() == 0 and ingest.read_batch(again.tables, "yellow").count() == pending.count()
    names = collections.Counter(r.file_name for r in tables.read(ingest.LEDGER).collect())
    assert all(names[r.source_file] == 1 for r in pending.select("source_file").distinct().collect())


def test_new_files_need_a_later_run_time(spark, sf0001):
    tables, landed = latest(spark, run_folder(spark, "test_clock")), read_landed(spark, sf0001, "green")
    tables = elt.ingest_files(tables, landed, "green", RUN_1, None, "2024-12").tables
    tables = elt.stage_increment(tables, "green", RUN_1).tables
    assert elt.ingest_files(tables, landed, "green", RUN_1, None, "2024-12").appended.isEmpty()
    with pytest.raises(ValueError):
        elt.ingest_files(tables, landed, "green", RUN_1)


def test_resume_report_laws(spark, sf001):
    report = elt.resume_ingest_after_stop(spark, sf001, run_time=dt.datetime(2025, 9, 1))
    rows = report.collect()
    assert len({r.file_name for r in rows}) == len(rows)
    pending_rows = sum(r.landed_rows for r in rows if not r.in_ledger)
    assert sum(r.loaded_now for r in rows) == pending_rows
    assert all(r.loaded_now == 0 for r in rows if r.in_ledger)


REBUILD = {"mart_daily_taxi_performance": trips.daily_performance, "mart_demand_prediction": trips.hourly_demand,
           "trip_location_network_metrics": trips.location_network}


def assert_marts_equal_a_rebuild(tables):
    unified = tables.read(elt.UNIFIED)
    for name, rebuild in REBUILD.items():
        full = rebuild(unified)
        assert multiset(marts.read(tables, name).select(*full.columns)) == multiset(full), name


def test_marts_follow_loads_and_reloads(spark, sf0001):
    landed = {s: read_landed(spark, sf0001, s) for s in elt.SERVICES}
    zones, root = read_zones(spark, sf0001), run_folder(spark, "test_marts")
    first = elt.catch_up(latest(spark, root), landed, zones, None, "2024-12", RUN_1)
    assert_marts_equal_a_rebuild(first)
    second = elt.catch_up(first, landed, zones, run_time=RUN_2)
    assert_marts_equal_a_rebuild(second)
    changes = marts.daily_changes(first, second).collect()
    rows = lambda tables: {(r.pickup_date, r.borough, r.service_type): r.num_trips for r in marts.read(tables, "mart_daily_taxi_performance").collect()}
    old, new = rows(first), rows(second)
    assert changes and all((old.get(tuple(r)[:3], 0), new.get(tuple(r)[:3], 0)) == (r.old_trips, r.new_trips) for r in changes)
    assert {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)} <= {tuple(r)[:3] for r in changes}
    third = elt.catch_up(second, landed, zones, run_time=RUN_2 + dt.timedelta(1))
    assert marts.daily_changes(second, third).isEmpty()

    files = [f"{s}_tripdata_2024-12.parquet" for s in elt.SERVICES]
    corrected = {s: rows.where(F.col("source_file").isin(files) & (F.col("total_amount") >= 20)) for s, rows in landed.items()}
    gone = {s: rows.where(F.col("source_file").isin(files) & (F.col("total_amount") < 20)).count() for s, rows in landed.items()}
    after = elt.reload_files(third, corrected, files, zones, RUN_2 + dt.timedelta(2))
    again = elt.reload_files(after, corrected, files, zones, RUN_2 + dt.timedelta(2))
    assert sum(gone.values()) > 0
    for s in elt.SERVICES:
        assert ingest.read_batch(after, s).count() == ingest.read_batch(third, s).count() - gone[s]
    assert_marts_equal_a_rebuild(after)
    for table in (elt.UNIFIED, *(elt.staged_table(s) for s in elt.SERVICES), *REBUILD):
        assert multiset(after.read(table)) == multiset(again.read(table)), table


def test_monthly_files_are_found_by_name(spark, tmp_path):
    # Made-up files: an older one has other types and no location of the dropoff, a later one a column more.
    write = lambda rows, schema, name: (spark.createDataFrame(rows, schema).withColumn("tpep_pickup_datetime", F.lit("2024-01-03 10:00:00").cast("timestamp"))
                                        .write.parquet(f"{tmp_path}/{name}"))
    write([(1.0, 5)], "passenger_count double, PULocationID int", "yellow_tripdata_2024-01.parquet")
    write([(2, 6, "x"), (3, 7, "y")], "passenger_count int, PULocationID long, extra_note string", "yellow_tripdata_2024-03.parquet")
    write([(4, 8)], "passenger_count int, PULocationID int", "yellow_tripdata_2024-04.parquet")
    write([(4, 8)], "passenger_count int, PULocationID int", "unrelated.parquet")
    ledger = spark.createDataFrame([("yellow_tripdata_2024-04.parquet", "yellow", RUN_1)], schemas.LEDGER)
    tables = elt.with_ledger(latest(spark, run_folder(spark, "test_landing")), ledger)
    folders = {"yellow": str(tmp_path), "green": f"{tmp_path}/none"}
    tables, report = landing.ingest_folders(tables, folders, "2024-01", "2024-04", RUN_2)
    found = {(r.dataset_type, r.month): (r.status, r.rows_loaded) for r in report.collect()}
    assert found == {("yellow", "2024-01"): ("loaded", 1), ("yellow", "2024-02"): ("missing", 0), ("yellow", "2024-03"): ("loaded", 2),
                     ("yellow", "2024-04"): ("skipped", 0), **{("green", f"2024-0{m}"): ("missing", 0) for m in range(1, 5)}}
    assert sorted((r.passenger_count, r.PULocationID, r.file_name[-15:-8]) for r in ingest.read_batch(tables, "yellow").collect()) == [
        (1, 5, "2024-01"), (2, 6, "2024-03"), (3, 7, "2024-03")]
    columns = {r.file_name[-15:-8]: r for r in tables.read(landing.FILE_COLUMNS).collect()}
    assert columns["2024-03"].dropped == ["extra_note"] and "DOLocationID" in columns["2024-01"].missing
    again, report = landing.ingest_folders(tables, folders, "2024-01", "2024-04", RUN_2)
    assert {r.status for r in report.collect()} == {"skipped", "missing"}
    assert ingest.read_batch(again, "yellow").count() == 3


def test_run_times_do_not_follow_the_machines_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        text = spark.range(1).select(timestamp_literal(dt.datetime(2025, 1, 2, 3)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-01-02 03:00:00"


def test_quality_summary_of_clean_trips(spark, sf0001, tmp_path):
    clean = read_landed(spark, sf0001, "yellow").limit(0)
    clean.write.parquet(f"{tmp_path}/yellow_tripdata.parquet")
    spark.read.parquet(f"{sf0001}/taxi_zones.parquet").write.parquet(f"{tmp_path}/taxi_zones.parquet")
    rows = checks.trip_quality_check_summary(spark, str(tmp_path)).collect()
    assert rows and all(r["failures"] == 0 for r in rows)
