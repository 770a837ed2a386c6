"""Demand features on a real training series, against DuckDB SQL and brute-force loops."""

import collections
import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from fareflow.operators import timeseries as TS
from fareflow.plans import demand as D

MIN_HOURS = 1000


@pytest.fixture(scope="module")
def series_dir(spark, sf001, tmp_path_factory):
    series = D.demand_training_series(spark, sf001, min_hours=MIN_HOURS)
    out = str(tmp_path_factory.mktemp("series") / "series.parquet")
    series.write.mode("overwrite").parquet(out)
    return out


@pytest.fixture(scope="module")
def series(spark, series_dir):
    return spark.read.parquet(series_dir)


def sql_rows(series_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW series AS SELECT * FROM read_parquet('{series_dir}/*.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def keyed(rows):
    return {(r["group_id"], r["pickup_datetime"]): r for r in rows}


def test_series_is_dense_and_ewma_filled(spark, sf001, series):
    groups = series.select("group_id").distinct().count()
    assert groups > 0
    bounds = series.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
    hours = int((bounds[1] - bounds[0]).total_seconds() // 3600) + 1
    assert series.count() == groups * hours
    mart = D.with_ts(D.demand_mart_of(spark, sf001))
    kept = mart.join(series.select(*D.GROUP_KEYS).distinct(), D.GROUP_KEYS, "left_semi").where(
        F.col("pickup_date").between("2022-01-01", "2025-08-31"))
    obs = collections.defaultdict(dict)
    for r in kept.collect():
        obs[(r.pickup_zone, r.pickup_borough, r.service_type)][r.pickup_datetime] = r.total_trips
    got = {(r.pickup_zone, r.pickup_borough, r.service_type, r.pickup_datetime): r.total_trips
           for r in series.collect()}
    a = 2 / 25
    for g, points in obs.items():
        level, last = None, None
        t = bounds[0]
        step = dt.timedelta(hours=1)
        while t <= bounds[1]:
            if t in points:
                x = points[t]
                if level is None:
                    level = float(x)
                else:
                    w = (1 - a) ** ((t - last).total_seconds() / 3600)
                    level = (w * level + a * x) / (w + a)
                last = t
                expected = x
            else:
                expected = math.trunc(level) if level is not None else 0
            assert got[(*g, t)] == expected, (g, t)
            t += step


def test_lags_rolling_calendar_against_sql(series_dir, series):
    feats = D.calendar_features(TS.rolling_means(
        TS.lag_features(series, ["group_id"], "pickup_datetime", "total_trips", D.LAGS),
        ["group_id"], "pickup_datetime", "total_trips", [3, 168]))
    got = keyed([r.asDict() for r in feats.collect()])
    expected = keyed(sql_rows(series_dir, """
        SELECT group_id, pickup_datetime,
               coalesce(lag(total_trips, 24) OVER w, 0) AS lag_24h, coalesce(lag(total_trips, 168) OVER w, 0) AS lag_168h,
               avg(total_trips) OVER (PARTITION BY group_id ORDER BY pickup_datetime ROWS 2 PRECEDING) AS rolling_mean_3,
               avg(total_trips) OVER (PARTITION BY group_id ORDER BY pickup_datetime ROWS 167 PRECEDING)
                 AS rolling_mean_168,
               hour(pickup_datetime) AS hour, isodow(pickup_datetime) - 1 AS dayofweek,
               day(pickup_datetime) AS dayofmonth, isodow(pickup_datetime) >= 6 AS is_weekend,
               CASE WHEN hour(pickup_datetime) BETWEEN 6 AND 9 THEN 'morning'
                    WHEN hour(pickup_datetime) BETWEEN 10 AND 15 THEN 'midday'
                    WHEN hour(pickup_datetime) BETWEEN 16 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
               sin(2 * pi() * hour(pickup_datetime) / 24) AS hour_sin
        FROM series WINDOW w AS (PARTITION BY group_id ORDER BY pickup_datetime)"""))
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        for c in ("lag_24h", "lag_168h", "hour", "dayofweek", "dayofmonth", "is_weekend", "time_of_day"):
            assert g[c] == e[c], (k, c)
        for c in ("rolling_mean_3", "rolling_mean_168", "hour_sin"):
            assert g[c] == pytest.approx(e[c], abs=1e-12), (k, c)


def test_split_baseline_and_fallback_against_sql(series_dir, series):
    split = {(r.group_id, r.pickup_datetime): r.split for r in D.with_split(series).collect()}
    cutoff = sql_rows(series_dir, "SELECT CAST(max(pickup_datetime) AS DATE) - INTERVAL 8 MONTH AS c FROM series")[0]["c"]
    assert all((v == "train") == (k[1] <= cutoff) for k, v in split.items())
    base = {r.split: (r.rows, r.mae) for r in D.seasonal_naive_mae(D.with_split(series)).collect()}
    expected = sql_rows(series_dir, f"""
        SELECT CASE WHEN s.pickup_datetime <= TIMESTAMP '{cutoff}' THEN 'train' ELSE 'test' END AS split,
               COUNT(*) AS n, AVG(abs(s.total_trips - p.total_trips)) AS mae
        FROM series s JOIN series p ON p.group_id = s.group_id
             AND p.pickup_datetime = s.pickup_datetime - INTERVAL 168 HOUR
        GROUP BY 1""")
    for e in expected:
        assert base[e["split"]][0] == e["n"]
        assert base[e["split"]][1] == pytest.approx(e["mae"], rel=1e-12)
    fallback = {r.group_id: r.fallback for r in D.fallback_last_24h(series).collect()}
    expected = sql_rows(series_dir, """
        SELECT group_id, CAST(trunc(avg(total_trips)) AS BIGINT) AS fallback FROM (
          SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY pickup_datetime DESC) AS rn FROM series)
        WHERE rn <= 24 GROUP BY 1""")
    assert fallback == {e["group_id"]: e["fallback"] for e in expected}


def test_encoding_uses_sorted_train_dictionary(series):
    encoded, dictionaries = D.encode_categories(D.with_split(D.feature_matrix(series)))
    groups = sorted({r.group_id.strip().lower() for r in encoded.where("split = 'train'").collect()})
    assert [r.value for r in dictionaries["group_id"].orderBy("code").collect()] == groups
    codes = {r.group_id: r.group_id_code for r in encoded.select("group_id", "group_id_code").distinct().collect()}
    assert all(codes[g] == groups.index(g.strip().lower()) for g in codes)
    assert encoded.where("time_of_day_code is null").count() == 0


def test_leak_free_group_mean_uses_training_hours_only(series):
    cutoff = D.split_cutoff(series)
    means = {r.group_id: r.group_mean_trips for r in D.feature_matrix(series, leak_free=True)
             .select("group_id", "group_mean_trips").distinct().collect()}
    expected = {r.group_id: r.m for r in series.where(F.col("pickup_datetime") <= F.lit(cutoff))
                .groupBy("group_id").agg(F.avg("total_trips").alias("m")).collect()}
    assert means.keys() == expected.keys()
    assert all(means[g] == pytest.approx(expected[g], rel=1e-12) for g in means)
