"""Calendar and time-of-day columns.

Three weekday conventions are in use and each function names its own:
ISO (Monday=1..Sunday=7) for staged trips, Monday=0..Sunday=6 for model features
and Sunday=0..Saturday=6 for the legacy summary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_seconds(ts: Column) -> Column:
    """Drop sub-second fractions of a timestamp."""
    return F.date_trunc("second", ts)


def iso_weekday(ts: Column) -> Column:
    """Monday=1 .. Sunday=7."""
    return (F.weekday(ts) + 1).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Monday=0 .. Sunday=6."""
    return F.weekday(ts).cast("int")


def weekday_sunday0(ts: Column) -> Column:
    """Sunday=0 .. Saturday=6."""
    return (F.dayofweek(ts) - 1).cast("int")


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds between two timestamps divided by 60; negative kept."""
    return (F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)) / F.lit(60.0)


def hour_timestamp(day: Column, hour: Column) -> Column:
    """Timestamp of ``hour`` o'clock on ``day``."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp"))


def is_rush_hour(hour: Column) -> Column:
    """Hours 7-9 and 16-19, bounds included."""
    return hour.between(7, 9) | hour.between(16, 19)


def time_of_day(hour: Column) -> Column:
    """'morning' 6-9, 'midday' 10-15, 'evening' 16-20, else 'night'."""
    return (F.when(hour.between(6, 9), "morning")
            .when(hour.between(10, 15), "midday")
            .when(hour.between(16, 20), "evening")
            .otherwise("night"))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of ``2*pi*value/period``."""
    angle = F.lit(2 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def half_turn_sine(flag: Column) -> Column:
    """sin(pi * flag) with true as 1: 0 for false and about 1.2e-16 for true.

    The demand model was trained with this encoding under both the 'sin' and the
    'cos' name of the weekend and rush-hour flags, so features keep it.
    """
    return F.sin(F.lit(math.pi) * flag.cast("double"))
