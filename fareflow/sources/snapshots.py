"""Tables of one warehouse folder that change together.

A table is a set of partition folders, one or more for each pickup month. A write only adds
folders; which of them a table consists of is listed, for all tables at once, in a small version
file. Publishing the next version is one rename, so a reader sees all changes of a run or none,
and a run that stops earlier leaves every table as it was. Folders and versions of earlier
states stay in place, so that readers that have begun on them can finish; removing them is left
to whoever runs the warehouse. One run at a time may publish; a second one is refused.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.session import side_by_side

#: Partition column: pickup month as yyyymm.
PARTITION = "yyyymm"
_VERSIONS = "_versions"


def month_partition(ts: Column) -> Column:
    """Partition value yyyymm (int) of a timestamp or date."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


@dataclass(frozen=True)
class Part:
    """New folders of a table, by month, and the months whose old folders they replace."""

    table: str
    schema: T.StructType
    folders: dict[str, str]
    #: None: all months; an empty set: none, the folders are added.
    replaces: frozenset[str] | None


@dataclass(frozen=True)
class Snapshot:
    """One state of all tables under ``root``: a published one, or a draft that follows it."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)

    def has(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, months: list[int | None] | None = None) -> DataFrame:
        """Rows of a table; of the given months only, if any are given."""
        known = self.tables[table]
        folders = known["folders"]
        if months is not None:
            folders = {month: runs for month, runs in folders.items() if month in map(_folder, months)}
        return self._rows(table, T.StructType.fromJson(known["schema"]), folders)

    def changed_months(self, other: Snapshot, table: str) -> list[int | None]:
        """Months whose folders differ between two states of a table."""
        mine, theirs = (t.tables.get(table, {"folders": {}})["folders"] for t in (self, other))
        names = [m for m in mine.keys() | theirs.keys() if mine.get(m) != theirs.get(m)]
        return [int(m.split("=")[1]) if m.split("=")[1].isdigit() else None for m in names]

    def rows_of(self, part: Part) -> DataFrame:
        """The new rows of a part."""
        return self._rows(part.table, part.schema, {month: [run] for month, run in part.folders.items()})

    def _rows(self, table: str, schema: T.StructType, folders: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.root}/{table}/{run}/{month}" for month, runs in folders.items() for run in runs]
        if not paths:
            return self.spark.createDataFrame([], schema)
        partitions = [T.StructField("run", T.StringType()), T.StructField(PARTITION, T.IntegerType())]
        stored = T.StructType([f for f in schema if f.name != PARTITION] + partitions)
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/{table}").parquet(*paths).select(*schema.names)

    def write(self, rows: DataFrame, table: str, replaces: list[int | None] | None = (), gather: bool = True) -> Part:
        """Store rows in new folders, which belong to the table only once ``with_parts`` takes them in.

        ``replaces`` lists the months whose stored rows give way; None replaces the whole table.
        Rows without a partition column form one partition. ``gather`` brings the rows of a month
        together first; without it each task writes a file for every month that it holds.
        """
        run = f"run={uuid.uuid4().hex}"
        placed = rows if PARTITION in rows.columns else rows.withColumn(PARTITION, F.lit(0))
        with side_by_side(rows.sparkSession):
            (placed.hint("rebalance", PARTITION) if gather else placed).write.mode("errorifexists").partitionBy(PARTITION).parquet(
                f"{self.root}/{table}/{run}")
        months = [name for name in children(self.spark, f"{self.root}/{table}/{run}") if name.startswith(f"{PARTITION}=")]
        return Part(table, rows.schema, dict.fromkeys(months, run), None if replaces is None else frozenset(map(_folder, replaces)))

    def with_parts(self, *parts: Part) -> Snapshot:
        """A draft of the next state. Later steps can read it; others see it after ``publish``."""
        tables = dict(self.tables)
        for part in parts:
            old = tables.get(part.table, {"folders": {}})["folders"]
            folders = {} if part.replaces is None else {m: list(runs) for m, runs in old.items() if m not in part.replaces}
            for month, run in part.folders.items():
                folders.setdefault(month, []).append(run)
            tables[part.table] = {"schema": part.schema.jsonValue(), "folders": folders}
        return replace(self, tables=tables)

    def publish(self) -> Snapshot:
        """Make this draft the state that everyone reads."""
        _put_version(self.spark, self.root, self.version + 1, json.dumps(self.tables))
        return replace(self, version=self.version + 1)


def _folder(month: int | None) -> str:
    return f"{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"


def months_of(rows: DataFrame) -> list[int | None]:
    """Distinct partition values: a short list, bounded by the calendar span of the rows."""
    return [r[0] for r in rows.select(PARTITION).distinct().collect()]


def latest(spark: SparkSession, root: str) -> Snapshot:
    """The last published state; an empty one for a new folder."""
    root = root.rstrip("/")
    numbers = [int(name) for name in children(spark, f"{root}/{_VERSIONS}") if name.isdigit()]
    if not numbers:
        return Snapshot(spark, root)
    text = spark.read.text(f"{root}/{_VERSIONS}/{max(numbers)}", wholetext=True).first()[0]
    return Snapshot(spark, root, max(numbers), json.loads(text))


def _files(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    files, at = _files(spark, path)
    return [s.getPath().getName() for s in files.listStatus(at)] if files.exists(at) else []


def modified(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present state of some files or folders: it changes with their size and time."""
    stats = []
    for path in paths:
        files, at = _files(spark, path)
        stats.append(f"{files.getContentSummary(at).getLength()}-{files.getFileStatus(at).getModificationTime()}")
    return hashlib.sha1("|".join(stats).encode()).hexdigest()[:16]


def _put_version(spark: SparkSession, root: str, number: int, text: str) -> None:
    files, target = _files(spark, f"{root}/{_VERSIONS}/{number}")
    if files.exists(target):
        raise RuntimeError(f"another run has published version {number} of {root}")
    _, draft = _files(spark, f"{root}/{_VERSIONS}/.{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(draft, target):
        raise RuntimeError(f"version {number} of {root} could not be published")
