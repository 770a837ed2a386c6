"""Hash keys of trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fixed text that stands for a null field inside a surrogate key, so that a null
#: and an empty string hash differently. Must stay exactly this value for keys to
#: match keys made elsewhere with the same convention.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def key_text(value: Column, dtype: T.DataType | None = None) -> Column:
    """Canonical text of a key field: timestamps as 'yyyy-MM-dd HH:mm:ss' (fractions dropped)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def surrogate_key(*fields: Column, null_text: str = SURROGATE_KEY_NULL) -> Column:
    """Lowercase hex MD5 of the fields' text joined by '-', each null as ``null_text``."""
    parts = [F.coalesce(f, F.lit(null_text)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def legacy_trip_uid(pickup: Column, dropoff: Column, total_amount: Column) -> Column:
    """MD5 of pickup, dropoff ('yyyy-MM-dd HH:mm:ss') and amount (2 places) joined by '||'.

    Null parts are skipped, so different trips can share an id.
    """
    return F.md5(F.concat_ws("||",
                             F.date_format(pickup, "yyyy-MM-dd HH:mm:ss"),
                             F.date_format(dropoff, "yyyy-MM-dd HH:mm:ss"),
                             total_amount.cast("decimal(18,2)").cast("string")))
