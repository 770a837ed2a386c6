"""Session set-up and shared execution helpers."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on: wall-clock timestamps are read as UTC, AQE
#: re-plans shuffles at run time (partition coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: A dimension larger than this many rows is joined by shuffle, not broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "fareflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on for an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only when the
    session has none, the warehouse folder of the session is used instead, which
    is shared storage by the same convention.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0] if _is_session_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fareflow_checkpoints"
    sc.setCheckpointDir(configured)
    return configured


def _is_session_subdir(path: str) -> bool:
    # setCheckpointDir creates a per-application uuid subfolder; tables go beside it.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job run writes, under the shared root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fareflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``max_rows``.

    The count runs ``limit(max_rows + 1)`` so that checking a large table stops
    early; beyond the bound the frame is returned as is and the join shuffles.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A UTC wall-clock time as a column, whatever time zone the driver's machine is in."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp")


#: Partitions that a task writes side by side; with more of them it sorts the rest of its rows.
OPEN_PARTITIONS = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks write their partitions side by side.

    By default a task sorts its rows by partition first, which spills to disk when they are many.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a parquet table and return the table read back.

    Returning the written table (not the plan that produced it) lets later steps
    start from the stored result instead of recomputing its lineage. Rows of a partitioned
    table are brought together first, so that each partition has few files.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with side_by_side(df.sparkSession) if partition_by else nullcontext():
        writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


#: CSV options of the result sinks: a header line, and names kept with their blanks.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write a (small) result table as CSV with a header and return it read back.

    ``single_file`` writes one part file, for tables bounded by groups or nodes
    rather than by data volume.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)
