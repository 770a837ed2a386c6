"""Live figures and driver moves on small made-up trips."""

import datetime as dt
import itertools

import numpy as np
import pytest

from fareflow.plans import repositioning
from fareflow.session import run_folder
from fareflow.sources.snapshots import latest
from fareflow.streaming import kpis

DAY = dt.datetime(2024, 5, 1, 10)
SCHEMA = ("VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, PULocationID int, DOLocationID int, "
          "total_amount double, tip_amount double, source_file string")


def trip(day, zone, amount, file, tip=0.0):
    start = DAY + dt.timedelta(days=day)
    return (1, start, start + dt.timedelta(minutes=5), zone, 9, amount, tip, file)


# The first trip is sent again with another amount, out of order; one row repeats; one zone is unknown.
FILES = [[trip(0, 1, 10.0, "f1"), trip(0, 2, 5.0, "f1"), trip(0, 2, 5.0, "f1"), trip(40, 1, -3.0, "f1")],
         [trip(0, 1, 12.0, "f2", 2.0), trip(0, 1, 12.0, "f2", 1.0), trip(1, 7, 1.0, "f2")],
         [trip(0, 1, 11.0, "f3"), trip(40, 1, None, "f0")]]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 1, 0, 2, 0)])
def test_figures_do_not_depend_on_order_or_repeats(spark, order):
    root = run_folder(spark, "test_kpis")
    for i in order:
        kpis.apply_batch(latest(spark, root), spark.createDataFrame(FILES[i], SCHEMA), "yellow").publish()
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (9, "South")], "locationid int, borough string")
    found = {(str(r.pickup_date), r.borough): (r.service_type, r.num_trips, r.total_amount)
             for r in kpis.borough_figures(spark, {"yellow": root, "green": f"{root}_none"}, zones).collect()}
    assert found == {("2024-05-01", "North"): ("yellow_trip", 2, 16.0), ("2024-05-02", None): ("yellow_trip", 1, 1.0),
                     ("2024-06-10", "North"): ("yellow_trip", 1, -3.0)}


def test_moves_are_the_cheapest():
    draw = np.random.default_rng(3)
    for _ in range(60):
        spare, short = draw.integers(1, 4, draw.integers(1, 4)), draw.integers(1, 4, draw.integers(1, 4))
        miles = draw.integers(1, 9, (len(spare), len(short))).astype(float)
        moves = repositioning.cheapest_moves(spare, short, miles)
        assert (moves >= 0).all() and (moves.sum(1) <= spare).all() and (moves.sum(0) <= short).all()
        assert moves.sum() == min(spare.sum(), short.sum())
        few, many = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(short)), short)
        if len(few) > len(many):
            few, many, miles, moves = many, few, miles.T, moves.T
        if len(many) <= 7:
            best = min(sum(miles[a, b] for a, b in zip(few, chosen)) for chosen in itertools.permutations(many, len(few)))
            assert (moves * miles).sum() == pytest.approx(best)


def test_plan_of_an_hour(spark):
    # Two drivers end in zone 2 and one starts in zone 1, all on Wednesdays at 10; zone 5 has no place.
    trips = spark.createDataFrame([(DAY, DAY, 1, 2), (DAY, DAY, 5, 2)], "pickup timestamp, dropoff timestamp, PULocationID int, DOLocationID int")
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (5, None, None)], "locationid int, latitude double, longitude double")
    rows = repositioning.hourly_balance(trips, points).groupBy("day_of_week", "hour").applyInPandas(repositioning.plan_hour, repositioning.PLAN_SCHEMA)
    assert [tuple(r) for r in rows.collect()] == [(3, 10, 2, 1, 1, pytest.approx(3961 * np.pi / 180))]
