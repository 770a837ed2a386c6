"""Data-quality checks on small inline tables: one passing and one failing case each."""

import datetime as dt

from pyspark.sql import functions as F

from fareflow.operators import quality as Q


def test_accepted_range_and_nulls(spark):
    df = spark.createDataFrame([(-1,), (0,), (10,), (11,), (None,)], "id int")
    assert sorted(r.id for r in Q.accepted_range(df, "id", 0, 10).collect()) == [-1, 11]
    assert sorted(r.id for r in Q.accepted_range(df, "id", 0, 10, inclusive=False).collect()) == [-1, 0, 10, 11]
    assert Q.accepted_range(df, "id", 0, 10, where="id > 0").count() == 1


def test_at_least_one_grouped(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None)], "g string, v int")
    assert [r.g for r in Q.at_least_one(df, "v", ["g"]).collect()] == ["b"]
    assert Q.at_least_one(df, "v").count() == 0


def test_cardinality_equality_symmetric_difference(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "a int")
    right = spark.createDataFrame([(1,), (1,), (2,), (2,)], "b int")
    got = sorted((r.side, r.value, r.n) for r in Q.cardinality_equality(left, "a", right, "b").collect()
                 if r.value is not None)
    assert got == [("left", 2, 1), ("right", 2, 2)]
    assert Q.cardinality_equality(left, "a", right, "b").where("value is null").count() == 1


def test_equal_rowcount_missing_side_counts_zero_difference(spark):
    left = spark.createDataFrame([("x",), ("x",), ("y",)], "f string")
    right = spark.createDataFrame([("x",), ("z",)], "f string")
    rows = {r.file: r for r in Q.equal_rowcount(left, right, "f", "f").collect()}
    assert (rows["x"].n_left, rows["x"].n_right, rows["x"].diff) == (2, 1, 1)
    assert rows["y"].diff == 0 and rows["z"].diff == 0
    assert {r.failures for r in rows.values()} == {1}


def test_equality_precision(spark):
    a = spark.createDataFrame([(1, 1.00001), (2, 2.0)], "id int, x double")
    b = spark.createDataFrame([(1, 1.00002), (2, 2.0)], "id int, x double")
    assert Q.equality(a, b, precision=4).count() == 0
    assert Q.equality(a, b, precision=8).count() == 2


def test_fewer_rows_than_equal_counts_fail(spark):
    a = spark.createDataFrame([("m",), ("m",)], "k string")
    b = spark.createDataFrame([("m",), ("m",), ("n",)], "k string")
    got = Q.fewer_rows_than(a, b, F.col("k"), F.col("k")).collect()
    # 'm' has 2 rows on both sides: equal counts fail; 'n' (0 vs 1) passes.
    assert [r.group for r in got] == ["m"]
    got = Q.fewer_rows_than(b, a, F.col("k"), F.col("k"), key_name="k").collect()
    assert sorted(r.k for r in got) == ["m", "n"]


def test_mutually_exclusive_ranges_with_and_without_buckets(spark):
    t = lambda h, m=0: dt.datetime(2024, 5, 1, h, m)
    rows = [("a", t(0), t(1)), ("a", t(1), t(2)), ("a", t(1, 30), t(3)), ("a", t(5), t(5)), ("a", t(6), t(4)),
            ("b", t(0, 59), t(1, 10)), ("b", t(1, 5), t(1, 20))]
    df = spark.createDataFrame(rows, "k string, lo timestamp, hi timestamp")
    plain = sorted((r.k, r.lo) for r in Q.mutually_exclusive_ranges(df, "lo", "hi", ["k"]).collect())
    bucketed = sorted((r.k, r.lo) for r in Q.mutually_exclusive_ranges(
        df, "lo", "hi", ["k"], bucket=F.date_trunc("hour", F.col("lo"))).collect())
    # (a, 1:00) overlaps 1:30; 5:00 is empty; 6:00 is inverted; (b, 0:59) crosses an hour into 1:05.
    assert plain == bucketed == [("a", t(1)), ("a", t(5)), ("a", t(6)), ("b", t(0, 59))]
    zero_ok = Q.mutually_exclusive_ranges(df, "lo", "hi", ["k"], zero_length_allowed=True)
    assert ("a", t(5)) not in [(r.k, r.lo) for r in zero_ok.collect()]


def test_not_accepted_not_constant_not_empty(spark):
    df = spark.createDataFrame([("g", 1, " "), ("g", 1, "x"), ("h", 2, ""), ("h", 3, None), ("i", None, "y")],
                               "g string, v int, s string")
    assert [r.value for r in Q.not_accepted_values(df, "v", [2, 9]).collect()] == [2]
    assert [r.g for r in Q.not_constant(df, "v", ["g"]).collect()] == ["g"]
    assert Q.not_empty_string(df, "s").count() == 2
    assert Q.not_empty_string(df, "s", trim=False).count() == 1


def test_not_null_proportion_and_unique(spark):
    df = spark.createDataFrame([("f", 1), ("f", None), ("e", 1), ("e", 1)], "f string, v int")
    assert [r.f for r in Q.not_null_proportion(df, "v", 0.9, 1.0, ["f"]).collect()] == ["f"]
    assert [(r.f, r.n) for r in Q.unique_combination(df, ["f", "v"]).collect()] == [("e", 2)]


def test_recency_and_relationships(spark):
    recent = spark.createDataFrame([(dt.datetime(2025, 1, 10),)], "ts timestamp")
    stale = spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "ts timestamp")
    got = Q.recency({"r": recent, "s": stale}, "ts", "2 days", now=dt.datetime(2025, 1, 11))
    assert [r.relation for r in got.collect()] == ["s"]
    child = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (None, 1)], "id int, p int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    got = Q.relationships_where(child, "id", parent, "id", from_condition="p <> 0")
    assert [r.id for r in got.collect()] == [3]


def test_sequential_values_with_buckets(spark):
    t = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    rows = [("a", t(h)) for h in (0, 1, 2, 4, 5, 30, 31)] + [("b", t(7))]
    df = spark.createDataFrame(rows, "g string, ts timestamp")
    for bucket in (None, F.date_trunc("day", F.col("ts"))):
        got = sorted((r.g, r.ts) for r in Q.sequential_values(df, "ts", 1, "HOUR", ["g"], bucket=bucket).collect())
        assert got == [("a", t(4)), ("a", t(30))]


def test_assert_equal_null_modes(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (None, 1.0), (None, None)], "a double, b double")
    assert Q.assert_equal(df, F.col("a"), F.col("b")).count() == 1
    assert Q.assert_equal(df, F.col("a"), F.col("b"), null_safe=True).count() == 2


def test_columns_match_set_case_insensitive():
    missing, extra = Q.columns_match_set(["A", "b", "Extra"], ["a", "B", "c"])
    assert missing == ["c"] and extra == ["Extra"]
