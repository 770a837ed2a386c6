"""Where spare drivers should go, per weekday and hour, with the fewest empty miles.

Trips are counted by zone in Spark; what remains is a transport problem for each of the 168 hours
of a week, over some hundred zones whatever the number of trips. The hours are solved in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions.calendar import iso_weekday
from fareflow.session import broadcast_if_small
from fareflow.sources.tables import read_landed, read_table

EARTH_MILES = 3961.0
HOURS_OF_WEEK = 168
PLAN_SCHEMA = "day_of_week int, hour int, from_location_id int, to_location_id int, drivers long, miles double"


def hourly_balance(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Trips that end less those that start in each zone with a place, by weekday and hour.

    ``trips`` has pickup, dropoff, PULocationID and DOLocationID; each end counts by its own time.
    """
    end = lambda time, zone, sign: F.struct(F.col(zone).alias("locationid"), iso_weekday(F.col(time)).cast("int").alias("day_of_week"),
                                            F.hour(time).alias("hour"), F.lit(sign).alias("sign"))
    ends = trips.select(F.inline(F.array(end("pickup", "PULocationID", -1), end("dropoff", "DOLocationID", 1))))
    balance = ends.groupBy("locationid", "day_of_week", "hour").agg(F.sum("sign").alias("balance")).where("balance <> 0")
    placed = points.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("locationid", "latitude", "longitude")
    return balance.join(broadcast_if_small(placed), "locationid")


def great_circle_miles(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Distances between all pairs of two lists of (latitude, longitude) in degrees."""
    a, b = np.radians(here)[:, None], np.radians(there)[None]
    half = np.sin((b - a) / 2) ** 2
    return 2 * EARTH_MILES * np.arcsin(np.sqrt(np.clip(half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1], 0, 1)))


def cheapest_moves(spare: np.ndarray, short: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """Drivers to send from each spare zone to each short one, at the least total of miles.

    Each round sends drivers along the cheapest way from a zone that still has some to one that
    still lacks some; a way may take back earlier moves. Prices keep all costs at 0 or more.
    """
    spare, short, moves = spare.copy(), short.copy(), np.zeros(miles.shape, np.int64)
    n, price = len(spare), np.zeros(sum(miles.shape))
    while spare.any() and short.any():
        cost = np.append(np.where(spare > 0, 0.0, np.inf), np.full(len(short), np.inf))
        came, open_ = np.full(len(cost), -1), np.ones(len(cost), bool)
        while True:
            at = int(np.argmin(np.where(open_, cost, np.inf)))
            if at >= n and short[at - n] > 0:
                break
            open_[at] = False
            if at < n:
                target, step = np.arange(n, len(cost)), miles[at] + price[at] - price[n:]
            else:
                target = np.flatnonzero(moves[:, at - n])
                step = price[at] - price[target] - miles[target, at - n]
            better = open_[target] & (cost[at] + np.maximum(step, 0) < cost[target])
            cost[target[better]] = cost[at] + np.maximum(step, 0)[better]
            came[target[better]] = at
        price += np.minimum(cost, cost[at])
        way = [at]
        while came[way[-1]] >= 0:
            way.append(int(came[way[-1]]))
        links = list(zip(way[1:], way))
        amount = min([spare[way[-1]], short[at - n], *(moves[b, a - n] for a, b in links if a >= n)])
        for a, b in links:
            if a < n:
                moves[a, b - n] += amount
            else:
                moves[b, a - n] -= amount
        spare[way[-1]] -= amount
        short[at - n] -= amount
    return moves


def plan_hour(zones: pd.DataFrame) -> pd.DataFrame:
    """Moves within one weekday and hour."""
    zones = zones.sort_values("locationid")
    spare, short = zones[zones.balance > 0], zones[zones.balance < 0]
    place = ["latitude", "longitude"]
    miles = great_circle_miles(spare[place].to_numpy(float), short[place].to_numpy(float))
    moves = cheapest_moves(spare.balance.to_numpy(), -short.balance.to_numpy(), miles)
    i, j = np.nonzero(moves)
    return pd.DataFrame({"day_of_week": zones.day_of_week.iloc[0], "hour": zones.hour.iloc[0], "from_location_id": spare.locationid.to_numpy()[i],
                         "to_location_id": short.locationid.to_numpy()[j], "drivers": moves[i, j], "miles": miles[i, j]})


def driver_repositioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zones should send spare drivers where, from all trips of both services."""
    trips = None
    for service in ("yellow", "green"):
        _, _, pickup, dropoff = schemas.SERVICES[service]
        rows = read_landed(spark, data_dir, service).select(F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"), "PULocationID", "DOLocationID")
        trips = rows if trips is None else trips.unionByName(rows)
    balance = hourly_balance(trips, read_table(spark, data_dir, "zone_coordinates"))
    # So few rows would share a task, but each hour takes a while to solve.
    return balance.repartition(HOURS_OF_WEEK, "day_of_week", "hour").groupBy("day_of_week", "hour").applyInPandas(plan_hour, PLAN_SCHEMA)
