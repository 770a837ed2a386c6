"""Spark helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.session import broadcast_if_small, cut_lineage

#: Size of a membership filter: 2**27 bits are 16 MB, whatever the number of keys.
FILTER_BITS = 27


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named as Spark names it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def texts_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id and UTF-8 text (null: empty) of each document, under names of their own.

    Only these two columns travel on, so other columns of ``docs`` may have any name.
    """
    return docs.select(docs[id_column].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_column].cast("string"), F.lit("")).cast("binary").alias("text"))


def fold(id_column: Column | str, folds: int = 5) -> Column:
    """Fold 0..folds-1 of a document: CRC-32 of its id as text (a null id: fold 0)."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def _free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_".join(["id", *docs.columns])


def without(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents whose id is not among ``ids`` (one column); a null id never is.

    The ids are broadcast only when they are counted to be few, else both sides shuffle.
    """
    name = _free_name(docs)
    gone = broadcast_if_small(cut_lineage(ids.toDF(name).where(F.col(name).isNotNull()).distinct()))
    return docs.join(gone, docs[id_column] == F.col(name), "left_anti")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop repeated rows: of rows with the same id and text one stays.

    Ids that occur once, normally all, are found on the id column alone; only rows of
    repeated ids are shuffled with their texts.
    """
    name = _free_name(docs)
    again = docs.groupBy(F.col(id_column).alias(name)).agg(F.count("*").alias("rows")).where("rows > 1")
    again = cut_lineage(again.select(name).where(F.col(name).isNotNull()))
    if again.isEmpty():
        return docs
    twins = docs.join(again, docs[id_column] == F.col(name), "left_semi")
    return without(docs, again, id_column).unionByName(twins.dropDuplicates([id_column, text_column]))


def membership_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter of 64-bit keys whose bits are well mixed: fixed size, no key is missed.

    It only spares work: rows that it lets through in error are sorted out by the join or
    aggregate behind it, so a filter that fills up costs time, never a row.
    """
    key = F.col(column)
    slots = F.explode(F.array(F.shiftrightunsigned(key, 64 - bits),
                              F.shiftrightunsigned(key, 64 - 2 * bits).bitwiseAND(F.lit((1 << bits) - 1))))
    words = (keys.select(slots.alias("slot"))
             .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("value")).toArrow())
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["word"].to_numpy()] = words["value"].to_numpy().view(np.uint64)
    return out


def may_contain(members: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those of a ``membership_filter``."""
    bits = int(len(members)).bit_length() + 5
    mask, found = np.uint64((1 << bits) - 1), np.ones(len(keys), bool)
    for shift in (64 - bits, 64 - 2 * bits):
        slot = (keys >> np.uint64(shift)) & mask
        found &= (members[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Rows of ``counts`` (column ``n``) above the lowest threshold that leaves at most ``limit``.

    The threshold comes from a histogram on a logarithmic scale, so nothing is sorted and the
    driver sees some hundred rows.
    """
    step = F.floor(F.log2("n") * 16)
    histogram = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    least, total = None, 0
    for row in histogram:
        total += row["count"]
        if total > limit:
            break
        least = row["step"]
    return counts.where(F.lit(False) if least is None else step >= least)


def summed(parts: DataFrame, tasks: int = 16) -> np.ndarray:
    """Sum of the float64 arrays in the column ``value`` (binary), one row per partition.

    Sums of ``tasks`` groups are made by the executors, so the driver adds up ``tasks``
    arrays however many partitions there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch["value"]:
                value = np.frombuffer(value.as_buffer(), np.float64)
                total = value.copy() if total is None else total + value
        if total is not None:
            yield pa.record_batch({"value": pa.array([total.tobytes()], pa.binary())})
    rows = parts.select("value").repartition(tasks).mapInArrow(run, "value binary").collect()
    return sum(np.frombuffer(r["value"], np.float64) for r in rows)
