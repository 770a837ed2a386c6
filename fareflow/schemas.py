"""Schemas of landed files, batch tables and the zone lookup."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
SHORT = T.ShortType()
INT = T.IntegerType()
LONG = T.LongType()
FLOAT = T.FloatType()
DOUBLE = T.DoubleType()
STRING = T.StringType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Landed monthly yellow files, as published (one column per published field).
LANDED_YELLOW = struct(
    ("VendorID", INT), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", LONG), ("trip_distance", DOUBLE), ("RatecodeID", LONG),
    ("store_and_fwd_flag", STRING), ("PULocationID", INT), ("DOLocationID", INT),
    ("payment_type", LONG), ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE), ("tolls_amount", DOUBLE), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("congestion_surcharge", DOUBLE), ("Airport_fee", DOUBLE),
    ("cbd_congestion_fee", DOUBLE), ("source_file", STRING),
)

#: Landed monthly green files.
LANDED_GREEN = struct(
    ("VendorID", INT), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING), ("RatecodeID", LONG), ("PULocationID", INT),
    ("DOLocationID", INT), ("passenger_count", LONG), ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE), ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE), ("ehail_fee", DOUBLE), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("payment_type", LONG), ("trip_type", LONG),
    ("congestion_surcharge", DOUBLE), ("cbd_congestion_fee", DOUBLE), ("source_file", STRING),
)

#: Typed yellow batch table (the ingest target), in column order.
BATCH_YELLOW = struct(
    ("VendorID", SHORT), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING), ("RatecodeID", SHORT), ("PULocationID", INT),
    ("DOLocationID", INT), ("passenger_count", SHORT), ("trip_distance", FLOAT),
    ("fare_amount", FLOAT), ("extra", FLOAT), ("mta_tax", FLOAT), ("tip_amount", FLOAT),
    ("tolls_amount", FLOAT), ("improvement_surcharge", FLOAT), ("total_amount", FLOAT),
    ("payment_type", SHORT), ("congestion_surcharge", FLOAT),
    ("file_name", STRING), ("ingest_time", TS),
)

#: Typed green batch table, in column order.
BATCH_GREEN = struct(
    ("VendorID", SHORT), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING), ("RatecodeID", SHORT), ("PULocationID", INT),
    ("DOLocationID", INT), ("passenger_count", SHORT), ("trip_distance", FLOAT),
    ("fare_amount", FLOAT), ("extra", FLOAT), ("mta_tax", FLOAT), ("tip_amount", FLOAT),
    ("tolls_amount", FLOAT), ("ehail_fee", FLOAT), ("improvement_surcharge", FLOAT),
    ("total_amount", FLOAT), ("payment_type", SHORT), ("trip_type", SHORT),
    ("congestion_surcharge", FLOAT), ("file_name", STRING), ("ingest_time", TS),
)

ZONES = struct(("locationid", INT), ("borough", STRING), ("zone", STRING), ("service_zone", STRING))

LEDGER = struct(("file_name", STRING), ("dataset_type", STRING), ("ingest_time", TS))

#: Per service: landed schema, batch schema, pickup and dropoff column names.
SERVICES = {
    "yellow": (LANDED_YELLOW, BATCH_YELLOW, "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": (LANDED_GREEN, BATCH_GREEN, "lpep_pickup_datetime", "lpep_dropoff_datetime"),
}
