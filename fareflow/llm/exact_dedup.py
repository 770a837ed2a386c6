"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is the value of its bytes, read as a polynomial, modulo two primes.
Chunks are hashed side by side as one matrix product and combine by shifting the left
hash by the length of the right chunk, so the length of a document does not matter. Texts
with equal fingerprints are then compared piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import may_contain, membership_filter, one_of_each, texts_of, without
from fareflow.llm.words import mix
from fareflow.session import cut_lineage

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_566_083_941)
#: Bytes of a chunk: 255 * prime * CHUNK stays below 2**53, so float64 products are exact.
CHUNK = 4096
#: Equal fingerprints are compared in pieces of so many bytes.
PIECE_BYTES = 1 << 20


def _powers() -> np.ndarray:
    rows = [(1, 1)]
    for _ in range(CHUNK - 1):
        rows.append(tuple(x * b % p for x, b, p in zip(rows[-1], BASES, PRIMES)))
    return np.array(rows[::-1], np.float64)


_POWERS = _powers()


def joined(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of a text from those of its two parts."""
    return tuple((a * pow(base, right_bytes, p) + b) % p for a, b, base, p in zip(left, right, BASES, PRIMES))


def fingerprint(text: bytes) -> tuple[int, int]:
    """Values of the text's polynomial modulo the two primes."""
    data = np.frombuffer(text, np.uint8)
    whole = len(data) // CHUNK
    out = (0, 0)
    for at in range(0, whole, 1024):  # 4 MB at a time
        rows = data[at * CHUNK:min(whole, at + 1024) * CHUNK].reshape(-1, CHUNK).astype(np.float64) @ _POWERS
        for row in rows.astype(np.int64).tolist():
            out = joined(out, row, CHUNK)
    tail = data[whole * CHUNK:]
    last = (tail.astype(np.float64) @ _POWERS[CHUNK - len(tail):]).astype(np.int64).tolist()
    return joined(out, last, len(tail))


def _keys(texts: list[bytes]) -> np.ndarray:
    prints = np.array([fingerprint(x) for x in texts], np.uint64).reshape(-1, 2)
    return mix(prints[:, 0] << np.uint64(32) | prints[:, 1])


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.lower() for x in batch["text"].to_pylist()]  # bytes: A-Z only
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "fingerprint": _keys(texts).view(np.int64),
            "n_bytes": pa.array([len(x) for x in texts], pa.int64()),
            "text_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())})


def _pieces_of(members: np.ndarray, piece_bytes: int):
    """Pieces of the texts whose fingerprint may be among the members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.lower() for x in batch["text"].to_pylist()]
            keys = _keys(texts)
            for i in np.flatnonzero(may_contain(members, keys)).tolist():
                text, starts = texts[i], range(0, len(texts[i]), piece_bytes)
                yield pa.record_batch({
                    "fingerprint": pa.array([keys[i].view(np.int64)] * len(starts), pa.int64()),
                    "n_bytes": pa.array([len(text)] * len(starts), pa.int64()),
                    "piece": pa.array(range(len(starts)), pa.int64()),
                    "data": pa.array([text[s:s + piece_bytes] for s in starts], pa.binary())})
    return run


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per document: the document that stays for its text, and the group's size.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of
    equal texts the largest id stays (``kept``); rows that repeat an id and its text are
    all marked as kept, and null ids never are unless the whole group has none. An empty
    table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the lower-cased text).
    """
    spark, key = docs.sparkSession, ["fingerprint", "n_bytes"]
    texts = texts_of(docs, id_column, text_column)
    marks = cut_lineage(texts.mapInArrow(
        _marks, "doc_id long, fingerprint long, n_bytes long, text_sha256 string"))

    several = marks.groupBy(*key).count().where("count > 1")
    members = spark.sparkContext.broadcast(membership_filter(several, "fingerprint"))
    pieces = texts.mapInArrow(lambda batches: _pieces_of(members.value, piece_bytes)(batches),
                              "fingerprint long, n_bytes long, piece long, data binary")
    # All pieces at one place are equal exactly when the smallest equals the largest: copies
    # meet in a merge that holds two pieces at a time, most of it before the shuffle.
    clashes = cut_lineage(pieces.groupBy(*key, "piece").agg(F.min("data").alias("low"), F.max("data").alias("high"))
                          .where("low <> high").select(*key).distinct())
    if clashes.isEmpty():
        marks = marks.withColumn("variant", F.lit(""))
    else:  # different texts share a fingerprint: their digests tell them apart
        marks = (marks.join(clashes.withColumn("clash", F.lit(True)), key, "left")
                 .withColumn("variant", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")).drop("clash"))
    key.append("variant")
    groups = marks.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = marks.join(groups.where("group_size > 1"), key, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another one keeps; repeated rows go too.

    Documents without an id stay.
    """
    return one_of_each(without(docs, exact_duplicates(docs).where("NOT kept").select("doc_id")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
