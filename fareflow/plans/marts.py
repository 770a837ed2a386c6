"""Upkeep of the three trip marts from the trips that a load added and replaced.

A mart is stored by pickup month as counts and sums, which can be taken back as well as added
to: a new trip counts with a plus sign, a replaced one with a minus sign. Only months with
changed trips are read and written. Averages are formed when a mart is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.plans import trips
from fareflow.session import cut_lineage
from fareflow.sources.snapshots import PARTITION, Snapshot, month_partition, months_of


def _money(*columns: str) -> Column:
    return sum((F.col(c).cast("double") for c in columns[1:]), F.col(columns[0]).cast("double"))


@dataclass(frozen=True)
class Mart:
    keep: Callable[[DataFrame], DataFrame]
    keys: dict[str, Column]
    #: Name of the row count, and what is summed beside it (never null).
    count: str
    sums: dict[str, Column]


def stored_marts() -> dict[str, Mart]:
    """The three marts by table name."""
    day, col = F.to_date("pickup_datetime"), F.col
    return {
        "mart_daily_taxi_performance": Mart(
            trips.well_priced, {"pickup_date": day, "borough": col("pickup_borough"), "service_type": col("service_type")},
            "num_trips", {"total_passengers": col("passenger_count").cast("long"), "total_fare": _money("fare_amount"),
                          "total_tips": _money("tip_amount"), "total_congestion_fees": _money("congestion_surcharge"),
                          "total_revenue": _money("fare_amount", "tip_amount", "congestion_surcharge")}),
        "mart_demand_prediction": Mart(
            lambda rows: rows, {"pickup_date": day, "pickup_hour": F.hour("pickup_datetime"), "pickup_zone": col("pickup_zone"),
                                "pickup_borough": col("pickup_borough"), "service_type": col("service_type")},
            "total_trips", {}),
        "trip_location_network_metrics": Mart(
            trips.travelled, {"source_location": col("pickup_zone"), "target_location": col("dropoff_zone")},
            "trip_count", {"distance": _money("trip_distance"), "amount": _money("total_amount"),
                           "minutes": F.coalesce("trip_duration_minutes", F.lit(0.0)),
                           "timed_trips": col("trip_duration_minutes").isNotNull().cast("long")}),
    }


def _changes(mart: Mart, rows: DataFrame) -> DataFrame:
    """Counts and sums by month and key of rows with a ``sign``."""
    kept = mart.keep(rows).select(month_partition(F.col("pickup_datetime")).alias(PARTITION), *(c.alias(n) for n, c in mart.keys.items()),
                                  "sign", *((F.col("sign") * c).alias(n) for n, c in mart.sums.items()))
    return kept.groupBy(PARTITION, *mart.keys).agg(F.sum("sign").cast("long").alias(mart.count), *(F.sum(n).alias(n) for n in mart.sums))


def refresh(tables: Snapshot, added: DataFrame, removed: DataFrame, marts: dict[str, Mart] | None = None) -> Snapshot:
    """A draft in which the marts (default: the three trip marts) include the added trips and lack the removed ones."""
    marts = stored_marts() if marts is None else marts
    rows = added.withColumn("sign", F.lit(1)).unionByName(removed.withColumn("sign", F.lit(-1)))
    parts = []
    for name, mart in marts.items():
        change = cut_lineage(_changes(mart, rows))
        months = months_of(change)
        if tables.has(name):
            both = tables.read(name, months).unionByName(change)
            change = (both.groupBy(PARTITION, *mart.keys).agg(*(F.sum(n).alias(n) for n in (mart.count, *mart.sums)))
                      .where(F.col(mart.count) != 0))
        parts.append(tables.write(change, name, months))
    return tables.with_parts(*parts)


def read(tables: Snapshot, name: str) -> DataFrame:
    """A stored mart with the columns of its full rebuild."""
    rows = tables.read(name)
    if name != "trip_location_network_metrics":
        return rows.drop(PARTITION)
    total = rows.groupBy("source_location", "target_location").agg(*(F.sum(n).alias(n) for n in rows.columns[3:]))
    return total.select("source_location", "target_location", "trip_count", F.bround(F.col("distance") / F.col("trip_count"), 2).alias("avg_distance"),
                        F.bround("amount", 2).alias("sum_total_amounts"),
                        F.bround(F.try_divide("minutes", "timed_trips"), 2).alias("avg_duration_minutes"))


def daily_changes(before: Snapshot, after: Snapshot, least: float = 0.005) -> DataFrame:
    """Rows of the daily mart whose trips, or revenue by ``least`` or more, differ between two states.

    Months whose folders are the same in both states are not read.
    """
    name = "mart_daily_taxi_performance"
    months = after.changed_months(before, name)
    keys = list(stored_marts()[name].keys)
    def side(tables: Snapshot, old: bool) -> DataFrame:
        rows = tables.read(name, months)
        trips_of, revenue = F.col("num_trips"), F.col("total_revenue")
        zero = F.lit(0)
        return rows.select(*keys, (trips_of if old else zero).cast("long").alias("old_trips"), (zero if old else trips_of).cast("long").alias("new_trips"),
                           (revenue if old else zero).cast("double").alias("old_revenue"), (zero if old else revenue).cast("double").alias("new_revenue"))
    both = side(after, False) if not before.has(name) else side(before, True).union(side(after, False))
    sums = both.groupBy(*keys).agg(*(F.sum(n).alias(n) for n in ("old_trips", "new_trips", "old_revenue", "new_revenue")))
    return sums.where((F.col("old_trips") != F.col("new_trips")) | (F.abs(F.col("old_revenue") - F.col("new_revenue")) >= least))
