"""Readers of the landed trip tables, the zone lookup and the ingest ledger.

All readers take the folder that holds the tables as an argument and read with an
explicit schema, so no file is sampled for inference and column pruning and filter
push-down reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow import schemas


def ensure_utc(spark: SparkSession) -> None:
    """Read the trip timestamps as UTC wall-clock times.

    The feeds carry naive local times. Hour, date and hourly-sequence logic is
    only stable when the session does not shift them (no daylight-saving gaps),
    so the readers pin the session time zone to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Landed trip records of one service ('yellow' or 'green'), all files."""
    ensure_utc(spark)
    landed = schemas.SERVICES[service][0]
    return spark.read.schema(landed).parquet(table_path(root, f"{service}_tripdata"))


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup: locationid, borough, zone, service_zone, strings as stored."""
    ensure_utc(spark)
    return spark.read.schema(schemas.ZONES).parquet(table_path(root, "taxi_zones"))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger of monthly files an earlier run already loaded."""
    ensure_utc(spark)
    return spark.read.schema(schemas.LEDGER).parquet(table_path(root, "ingest_ledger"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any other table of the folder, schema as stored."""
    return spark.read.parquet(table_path(root, name))


def monthly_file_name(service: str, month: str) -> str:
    """Name of a landed monthly file, e.g. ('yellow', '2025-01') -> 'yellow_tripdata_2025-01.parquet'."""
    return f"{service}_tripdata_{month}.parquet"


def months_between(first: str, last: str) -> list[str]:
    """'yyyy-MM' months from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_zone_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from its CSV seed (with header), locationid typed as int.

    No null marker is set: 'NA', 'NV', 'N/A' and 'Unknown' stay literal values, and
    blanks inside names are kept.
    """
    ensure_utc(spark)
    return (spark.read.schema(schemas.ZONES).option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """``df`` unchanged, or a ValueError naming the required columns it lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df
