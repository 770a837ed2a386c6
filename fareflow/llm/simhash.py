"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy keys.

Two 64-bit fingerprints that differ in at most two bits agree in one of three segments
and differ in at most one bit in another. The second segment is read as a word of the
binary Golay code: the indices of the codewords near it (itself and every one-bit change
of it, decoded) always meet the other's. The agreeing segment with one such index makes a
key, and fingerprints that share no key with another one are done. The others are verified
exactly: fingerprints within two bits of each other share a point at most one bit from
both, and such a point has at most 65 fingerprints around it, so no group is ever large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.llm.tables import may_contain, membership_filter, one_of_each, texts_of, without
from fareflow.llm.words import mix
from fareflow.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Words hashed at a time, so that a very long text needs little memory.
STEP = 1 << 16

#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_HIGH = np.array([_remainder(i << 11) for i in range(4096)], np.int64)
_ERROR = np.zeros(2048, np.int64)  # of the 23 bits, those in error, by remainder; at most 3
for _size in range(4):
    for _bits in combinations(range(23), _size):
        _ERROR[_remainder(sum(1 << b for b in _bits))] = sum(1 << b for b in _bits)


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the Golay codeword within three bits of each 23-bit word."""
    return (words ^ _ERROR[_HIGH[words >> 11] ^ words & 2047]) >> 11


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles: A-Z in lower case, repeats included."""
    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for at in range(0, total, STEP):
        part = words[at:at + STEP + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, one row each; those within two bits of each other share one."""
    parts = [(prints >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    near = [codeword_index(np.stack([p, *(p ^ (1 << b) for b in range(n))], 1)) for p, (_, n) in zip(parts, SEGMENTS)]
    keys = []
    for place, (same, other) in enumerate(permutations(range(3), 2)):
        keys.append((place << 40) + (parts[same][:, None] << 12) + near[other])
    return mix(np.concatenate(keys, 1).astype(np.uint64))


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(x.as_py(), shingle_words) for x in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})
    return run


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        for at in range(0, len(prints), 4096):
            part = prints[at:at + 4096]
            keys = np.sort(fuzzy_keys(part.view(np.uint64)), 1)
            first = np.ones(keys.shape, bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.record_batch({"key": keys[first].view(np.int64), "print": np.repeat(part, first.sum(1))})


def _points(members: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The points at most one bit from each fingerprint that may share a key."""
    flips = np.concatenate([[0], 1 << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    for batch in batches:
        every = batch["print"].to_numpy().view(np.uint64)
        for at in range(0, len(every), 4096):
            part = every[at:at + 4096]
            keys = fuzzy_keys(part)
            part = part[may_contain(members, keys.ravel()).reshape(keys.shape).any(1)]
            yield pa.record_batch({"point": (part[:, None] ^ flips).ravel().view(np.int64),
                                   "print": np.repeat(part, 65).view(np.int64)})


def near_duplicate_links(prints: DataFrame) -> DataFrame:
    """Links (left, right) that join up all of the distinct fingerprints within two bits.

    Every link is between fingerprints at most two bits apart, and any two such
    fingerprints are joined through their common point's smallest fingerprint.
    """
    shared = (prints.mapInArrow(_key_rows, "key long, print long").groupBy("key")
              .agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low <> high"))
    members = prints.sparkSession.sparkContext.broadcast(membership_filter(shared, "key"))
    points = prints.mapInArrow(lambda batches: _points(members.value, batches), "point long, print long")
    return (points.withColumn("low", F.min("print").over(Window.partitionBy("point")))
            .where("print <> low").select(F.col("print").alias("left"), F.col("low").alias("right")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document.

    Documents are linked when their fingerprints differ in at most two bits, and a group is
    what links reach. Texts without a word (null and empty ones too) have fingerprint zero
    and are linked like any other. ``component_id`` is the smallest id in the group; null
    ids are ignored there, so it is null only if the group has no other. Repeated rows each
    have a row. An empty table gives an empty result.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    texts = texts_of(docs, id_column, text_column)
    marks = cut_lineage(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"))
    firsts = cut_lineage(marks.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(near_duplicate_links(firsts.select("print")))
    roots = firsts.join(members.withColumnRenamed("node", "print"), "print")
    groups = roots.groupBy("root").agg(F.min("first_id").alias("group_id"))
    joined = roots.join(groups, "root").select("print", "group_id")
    ids = firsts.join(joined, "print", "left").select("print", F.coalesce("group_id", "first_id").alias("component_id"))
    return marks.join(ids, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents without an id stay; of repeated rows one stays.
    """
    return one_of_each(without(docs, near_duplicates(docs).where("doc_id <> component_id").select("doc_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
