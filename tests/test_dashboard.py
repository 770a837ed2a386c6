"""Dashboard tables on a few made-up rows, with answers worked out by hand."""

import datetime as dt
import math

import pytest

from fareflow.plans import toolkit

T0 = dt.datetime(2024, 5, 1)


def at(hour):
    return T0 + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def mart(spark):
    rows = [(dt.date(2024, 5, 1), h, z, b, s, 1) for h, z, b, s in [
        (0, "Pier", "North", "yellow_trip"), (1, "Pier", "North", "yellow_trip"), (2, "Pier", "North", "green_trip"),
        (0, "Hill", "North", "yellow_trip"), (0, "Dock", "South", "yellow_trip"), (0, None, None, "yellow_trip"), (1, None, None, "yellow_trip")]]
    rows.append((dt.date(2031, 1, 1), 0, "Dock", "South", "yellow_trip", 1))
    return spark.createDataFrame(rows, "pickup_date date, pickup_hour int, pickup_zone string, pickup_borough string, service_type string, total_trips long")


def test_straight_line_distance_of_trips(spark, tmp_path):
    trips = spark.createDataFrame([(1, 2, 80.0), (1, 2, 100.0), (2, 2, 1.0), (1, 3, 5.0)], "PULocationID int, DOLocationID int, trip_distance double")
    trips.write.parquet(f"{tmp_path}/yellow_tripdata.parquet")
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, None, None)], "locationid int, latitude double, longitude double")
    points.write.parquet(f"{tmp_path}/zone_coordinates.parquet")
    rows = {(r.PULocationID, r.DOLocationID): tuple(r)[2:] for r in toolkit.trip_distance_as_the_crow_flies(spark, str(tmp_path)).collect()}
    degree = 3961 * math.pi / 180  # miles of a degree along the equator
    assert rows == {(1, 2): (2, pytest.approx(degree), 90.0), (2, 2): (1, 0.0, 1.0), (1, 3): (1, None, 5.0)}
