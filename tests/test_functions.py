"""Column functions on small inline rows covering their edge cases."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fareflow.functions import keys, numeric, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_url_parts(spark):
    # Host: without schemes, up to the first '/', then '?'. Path: after the first '/' of the whole URL,
    # else from the first '?' on, cut at '?'. Parameter: after the first 'k=' up to '&'.
    cases = {"h/p": ("h", "p", None), "h?k=1": ("h", "", "1"), "h": ("h", "h", None), "": ("", "", None),
             "https://h/p?k=2&l=3": ("h", "/h/p", "2"), "android-app://h": ("h", "/h", None), "h/?k=": ("h", "", None),
             "h/p?xk=4&k=5": ("h", "p", "4"), "/": ("", "", None), None: (None, None, None)}
    rows = one_col(spark, list(cases)).select("v", text.url_host(F.col("v")).alias("h"), text.url_path(F.col("v")).alias("p"),
                                              text.url_parameter(F.col("v"), "k").alias("u")).collect()
    assert {r.v: (r.h, r.p, r.u) for r in rows} == cases


def test_slugify_column_and_name(spark):
    # Runs of blanks and hyphens become one '_', other symbols go, a leading digit gets a '_'.
    cases = {"": "", "A": "a", "a b": "a_b", "a - b": "a_b", "a_b": "a_b", "a/b.c": "abc", "9a": "_9a", "a9": "a9",
             "-": "_", "#9": "_9", "\u00e9a": "a"}
    rows = one_col(spark, list(cases)).select("v", text.slugify(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases
    assert text.slugify_name(None) is None
    assert all(text.slugify_name(k) == v for k, v in cases.items())


def test_haversine_miles_and_km(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 42.3601, -71.0589)], "a double, b double, c double, d double")
    row = df.select(numeric.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("mi"),
                    numeric.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "km").alias("km")).first()
    assert round(row.mi) == 190
    assert row.km == pytest.approx(row.mi * 1.60934)
    with pytest.raises(ValueError):
        numeric.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "nm")


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 2, None), (None, None, None), (5, 0, 1)], "a int, b int, c int")
    rows = df.select(numeric.safe_add(F.col("a"), F.col("b"), F.col("c")).alias("s"),
                     numeric.safe_subtract(F.col("a"), F.col("b"), F.col("c")).alias("d"),
                     numeric.safe_divide(F.col("a"), F.col("b")).alias("q")).collect()
    assert [(r.s, r.d) for r in rows] == [(6, -4), (2, -2), (0, 0), (6, 4)]
    assert [r.q for r in rows] == [0.5, None, None, None]


def test_width_bucket_edges(spark):
    # Five buckets of width 2 between 0 and 10: just below, on and just above each kind of edge.
    cases = {-0.01: 0, 0.0: 1, 0.01: 1, 1.99: 1, 2.0: 2, 2.01: 2, 9.99: 5, 10.0: 6, 10.01: 6, None: None}
    rows = one_col(spark, list(cases), "double").select("v", numeric.width_bucket(F.col("v"), 0.0, 10.0, 5).alias("b"))
    assert {r.v: r.b for r in rows.collect()} == cases


def test_surrogate_key_null_sentinel(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c"), (None, None, None)], "x string, y string, z string")
    got = [r.k for r in df.select(keys.surrogate_key(F.col("x"), F.col("y"), F.col("z")).alias("k")).collect()]
    n = keys.SURROGATE_KEY_NULL
    expected = [hashlib.md5(t.encode()).hexdigest() for t in ("a-b-c", f"a-{n}-c", f"{n}-{n}-{n}")]
    assert got == expected


def test_legacy_uid_skips_nulls(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05.678", None, -12.5)], "p string, d string, t double") \
        .select(F.col("p").cast("timestamp").alias("p"), F.col("d").cast("timestamp").alias("d"), "t")
    got = df.select(keys.legacy_trip_uid(F.col("p"), F.col("d"), F.col("t")).alias("u")).first().u
    assert got == hashlib.md5(b"2024-01-02 03:04:05||-12.50").hexdigest()


def test_monthly_names_and_required_columns(spark):
    from fareflow.sources import tables
    assert tables.monthly_file_name("green", "2025-03") == "green_tripdata_2025-03.parquet"
    assert tables.months_between("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert tables.require_columns(df, ["a"]) is df
    with pytest.raises(ValueError):
        tables.require_columns(df, ["a", "c"])


def test_zone_seed_csv_keeps_placeholders(spark, tmp_path):
    # Made-up seed rows: placeholder strings and a leading blank must survive.
    path = tmp_path / "zones.csv"
    path.write_text('locationid,borough,zone,service_zone\n1,NA,"  Blank Lead",N/A\n2,Unknown,NV,Yellow Zone\n')
    from fareflow.sources import tables
    rows = tables.read_zone_seed_csv(spark, str(path)).orderBy("locationid").collect()
    assert [tuple(r) for r in rows] == [(1, "NA", "  Blank Lead", "N/A"), (2, "Unknown", "NV", "Yellow Zone")]


def test_pivot_and_ordinal_group(spark):
    from fareflow.operators import reshape as R
    df = spark.createDataFrame([(1, "p"), (1, "p"), (1, "q"), (2, "it's"), (2, None)], "day int, kind string")
    sums = {r.day: r for r in R.pivot(df, ["day"], F.col("kind"), ["p", "q", "it's"]).collect()}
    assert [tuple(sums[d]) for d in (1, 2)] == [(1, 2, 1, 0), (2, 0, 0, 1)]
    counts = {r.day: r.n_p for r in R.pivot(df, ["day"], F.col("kind"), ["p"], agg="count", else_value=None,
                                            prefix="n_").collect()}
    assert counts == {1: 2, 2: 0}
    grouped = {r.day: r.n for r in R.group_by_ordinal(df, 1, F.count(F.lit(1)).alias("n")).collect()}
    assert grouped == {1: 3, 2: 2}
    assert sorted(R.relations_by_prefix(["trips_a", "TRIPS_B", "zones"], "trips_")) == ["TRIPS_B", "trips_a"]


def test_star_union_unpivot_nullcheck_dedupe(spark):
    from fareflow.operators import reshape as R
    a = spark.createDataFrame([(1, "x", 3)], "id int, Name string, fare int")
    b = spark.createDataFrame([(2, "east", 5)], "id int, side string, FARE int")
    u = R.union_relations({"a": a, "b": b}, exclude=["side"])
    assert u.columns == ["_source_relation", "id", "Name", "fare"]
    assert sorted((r._source_relation, r.id, r.Name, r.fare) for r in u.collect()) == [("a", 1, "x", 3),
                                                                                       ("b", 2, None, 5)]
    with pytest.raises(ValueError):
        R.union_relations({"a": a}, include=["id"], exclude=["fare"])
    assert R.star(a, ["NAME"], prefix="p_", suffix="_s").columns == ["p_id_s", "p_fare_s"]
    with pytest.raises(ValueError):
        R.star(a, ["id", "name", "fare"])
    long = R.unpivot(spark.createDataFrame([(1, None, True)], "id int, s string, f boolean"), ["id"], ["s", "f"],
                     cast_to="string")
    assert sorted((r.field_name, r.value) for r in long.collect()) == [("f", "true"), ("s", None)]
    nc = R.empty_strings_to_null(spark.createDataFrame([("", " ", 0)], "a string, b string, c int")).first()
    assert (nc.a, nc.b, nc.c) == (None, " ", 0)
    trips = spark.createDataFrame([("x", 7), ("x", 9), ("x", 8), (None, 3), (None, 4), ("y", None)], "zone string, fare int")
    dearest = R.deduplicate(trips, ["zone"], [F.desc("fare")])
    assert {r.zone: r.fare for r in dearest.collect()} == {"x": 9, None: 4, "y": None}
    assert [r.generated_number for r in R.generate_series(spark, 3).collect()] == [1, 2, 3]
    days = [r.date_day for r in R.date_spine(spark, "2024-01-01", "2024-01-04").collect()]
    assert len(days) == 3
