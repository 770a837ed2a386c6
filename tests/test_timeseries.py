"""Time-series operators against brute-force loops over small series built here.

The series below are made up for the tests: a few groups with gaps, a group with a
single observation and a group whose first hours are unobserved.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fareflow.operators import timeseries as TS

T0 = dt.datetime(2024, 3, 1, 0, 0)


def hours(k):
    return T0 + dt.timedelta(hours=k)


OBSERVED = {
    "a": {0: 5, 1: 7, 4: 2, 5: 9, 11: 4},
    "b": {3: 10},
    "c": {6: 1, 7: 3, 9: 8},
}


@pytest.fixture()
def observed(spark):
    rows = [(g, hours(h), v) for g, obs in OBSERVED.items() for h, v in obs.items()]
    return spark.createDataFrame(rows, "g string, ts timestamp, x long")


def brute_ewma(obs, n_hours, alpha):
    out, level, last = {}, None, None
    for h in range(n_hours):
        if h in obs:
            if level is None:
                level = float(obs[h])
            else:
                w = (1 - alpha) ** (h - last)
                level = (w * level + alpha * obs[h]) / (w + alpha)
            last = h
            out[h] = obs[h]
        else:
            out[h] = math.trunc(level) if level is not None else 0
    return out


def test_densify_covers_global_range(observed):
    dense = TS.densify(observed, ["g"], "ts", "x")
    assert dense.count() == 3 * 12
    assert dense.where("x is not null").count() == sum(len(v) for v in OBSERVED.values())


def test_ewma_fill_matches_recurrence(observed):
    filled = TS.ewma_fill(observed, ["g"], "ts", "x", "y", span=24)
    assert filled.count() == 3 * 12
    got = {(r.g, r.ts): r.y for r in filled.collect()}
    alpha = 2 / 25
    for g, obs in OBSERVED.items():
        expected = brute_ewma(obs, 12, alpha)
        for h, v in expected.items():
            assert got[(g, hours(h))] == v, (g, h)


def test_ema_is_bias_adjusted_weighted_mean(spark):
    vals = [3.0, 0.0, 4.0, 1.0, 5.0, 9.0]
    df = spark.createDataFrame([("a", hours(i), v) for i, v in enumerate(vals)], "g string, ts timestamp, x double")
    out = {r.ts: r for r in TS.ema_features(df, ["g"], "ts", "x", [3, 24]).collect()}
    for span in (3, 24):
        a = 2 / (span + 1)
        for t in range(len(vals)):
            num = sum((1 - a) ** i * vals[t - i] for i in range(t + 1))
            den = sum((1 - a) ** i for i in range(t + 1))
            assert out[hours(t)][f"ema_{span}"] == pytest.approx(num / den, rel=1e-12)


def test_lags_fill_with_zero_at_start_and_rolling_means(spark):
    vals = list(range(1, 31))
    df = spark.createDataFrame([("a", hours(i), v) for i, v in enumerate(vals)], "g string, ts timestamp, x long")
    lagged = {r.ts: r for r in TS.lag_features(df, ["g"], "ts", "x", [24]).collect()}
    for t in range(30):
        assert lagged[hours(t)].lag_24h == (vals[t - 24] if t >= 24 else 0.0)
    rolled = {r.ts: r for r in TS.rolling_means(df, ["g"], "ts", "x", [3]).collect()}
    for t in range(30):
        window = vals[max(0, t - 2): t + 1]
        assert rolled[hours(t)].rolling_mean_3 == pytest.approx(sum(window) / len(window))


def test_value_hours_before_reads_exact_time(spark):
    rows = [("a", hours(0), 1), ("a", hours(2), 5), ("a", hours(5), 7)]
    df = spark.createDataFrame(rows, "g string, ts timestamp, x long")
    out = {r.ts: r.prev for r in TS.value_hours_before(df, ["g"], "ts", "x", 2, "prev").collect()}
    assert out == {hours(0): None, hours(2): 1, hours(5): None}


def test_keep_well_observed_drops_null_keys(spark):
    rows = [("z", "b", 1), ("z", "b", 2), (None, "b", 1), (None, "b", 2), ("y", "b", 1)]
    df = spark.createDataFrame(rows, "zone string, borough string, v long")
    kept, groups = TS.keep_well_observed(df, ["zone", "borough"], 2)
    assert sorted(r.zone for r in groups.collect()) == ["z"]
    assert kept.count() == 2


def test_levels_follow_the_recurrence_over_months_and_years(spark):
    draw, rows, expected = random.Random(8), [], {}
    for group in ("a", "b"):
        hour, level, alpha = 0, None, 2 / 25
        for i in range(900):
            gap = draw.choice((1, 1, 1, 2, 30, 700, 40_000 if i == 450 else 3))
            hour, value = hour + gap, draw.randrange(50)
            weight = (1 - alpha) ** gap
            level = float(value) if level is None else (weight * level + alpha * value) / (weight + alpha)
            rows.append((group, hours(hour), value))
            expected[group, hours(hour)] = level
    found = TS.ewma_levels(spark.createDataFrame(rows, "g string, ts timestamp, x long"), ["g"], "ts", "x").collect()
    assert len(found) == len(rows)
    assert all(r["_level"] == pytest.approx(expected[r.g, r.ts], rel=1e-9) for r in found)
