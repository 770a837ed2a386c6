"""Passages that an earlier document already has, found with partitioned suffix trees.

A passage of 50 words repeats if two suffixes share a node 50 words deep in the suffix tree
of all documents. The tree is built in parts: suffixes go together whose first 50 words have
the same leading gram, the 8-word gram with the smallest hash. Neighbouring suffixes mostly
share it, so a stretch of text travels once for all of them. Grams that only one document
has can't lie in a repeat and are left out before any text moves. Where a gram is so common
that its part wouldn't fit a task, equal stretches are counted once and then split by the
whole first 50 words of their suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import may_contain, membership_filter, texts_of
from fareflow.llm.words import Block, blocks, mix, word_hashes
from fareflow.session import broadcast_if_small, cut_lineage

PASSAGE_WORDS = 50
GRAM_WORDS = 8
#: A gram in more stretches than this is split by longer beginnings.
PART_STRETCHES = 4000
#: Stretches are put into trees together up to about so many bytes.
TREE_BYTES = 3 << 20
#: Spans of at most so many documents go to every executor; more are joined by a shuffle.
BROADCAST_DOCUMENTS = 100_000
#: Texts go to Python in batches of about so many bytes, which several processes hold at once.
BATCH_BYTES = 4 << 20
#: A document without an id comes after all others.
NO_ID = (1 << 63) - 1

_STEP = np.uint64(0x9E3779B97F4A7C15)
SPANS = "doc_id long, print long, start long, stop long"


def names(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the ``length`` words from each position on, by doubling."""
    out, have = words, 1
    while have < length:
        step = min(have, length - have)
        out = mix(out[:max(0, len(out) - step)] * _STEP + out[step:])
        have += step
    return out


def stretches(words: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts that share a leading gram: first start, end, name of the gram."""
    grams = names(words, GRAM_WORDS)
    if len(words) < PASSAGE_WORDS:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    bits = np.uint64(len(grams).bit_length())
    least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)  # of equal grams the first
    have, width = 1, PASSAGE_WORDS - GRAM_WORDS + 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    place = (least & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    inside = np.zeros(len(words) + 1, np.int64)  # starts whose passage ends within their text
    has = np.diff(of_text) >= PASSAGE_WORDS
    np.add.at(inside, of_text[:-1][has], 1)
    np.add.at(inside, of_text[1:][has] - PASSAGE_WORDS + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:len(place)])
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    place = place[starts]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(starts) != 1)]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return starts[first], starts[last] + 1, grams[place[first]]


def _prints(block: Block, words: np.ndarray) -> np.ndarray:
    """A number for each text that tells texts with the same id apart."""
    order = np.arange(len(words)) - np.repeat(block.of_text[:-1], np.diff(block.of_text))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + order.astype(np.uint64) * _STEP))])
    return sums[block.of_text[1:]] - sums[block.of_text[:-1]]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        for block in blocks(batch["text"]):
            words = word_hashes(block)
            first, stop, gram = stretches(words, block.of_text)
            text = np.searchsorted(block.of_text, first, "right") - 1
            yield block, words, ids[block.first:block.first + block.texts], text, first, stop, gram


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, ids, text, _, _, gram in _found(batches):
        yield pa.record_batch({"gram": gram.view(np.int64), "doc_id": ids[text]})


def _texts(repeated: np.ndarray, common: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each stretch whose gram repeats."""
    for block, words, ids, text, first, stop, gram in _found(batches):
        keep = np.flatnonzero(may_contain(repeated, gram) & ~may_contain(common, gram))
        text, first, last = text[keep], first[keep], stop[keep] + PASSAGE_WORDS - 2
        ends = (block.starts[last] + block.lengths[last]).tolist()
        data = block.data.tobytes()  # Arrow never frees memoryviews that it has read
        yield pa.record_batch({
            "gram": gram[keep].view(np.int64), "doc_id": ids[text], "print": _prints(block, words)[text].view(np.int64),
            "start": first - block.of_text[text],
            "text": pa.array([data[a:b] for a, b in zip(block.starts[first].tolist(), ends)], pa.binary())})


def _common(common: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches with a common gram, named by all their words, with the names of their passages.

    Text that goes in circles has the same stretch over and over: a document has one row for all
    places of a stretch.
    """
    for block, words, ids, text, first, stop, gram in _found(batches):
        keep = may_contain(common, gram)
        if not keep.any():
            continue
        text, first, size = text[keep], first[keep], (stop - first)[keep]
        one, two = names(words, PASSAGE_WORDS), names(mix(words ^ _STEP), PASSAGE_WORDS)
        # The first and the last passage of a stretch overlap, so they cover all its words.
        whole = [mix(mix(name[first] * _STEP + name[first + size - 1]) + size.astype(np.uint64)) for name in (one, two)]
        order = np.lexsort((first, *whole, text))
        text, first, size, *whole = (column[order] for column in (text, first, size, *whole))
        head = np.flatnonzero(np.concatenate([[True], np.any([np.diff(column) != 0 for column in (text, *whole)], axis=0)]))
        starts = pa.ListArray.from_arrays(np.append(head, len(text)).astype(np.int32), first - block.of_text[text])
        text, first, size, *whole = (column[head] for column in (text, first, size, *whole))
        ends = np.cumsum(size)
        each = np.repeat(first - ends + size, size) + np.arange(size.sum())
        passages = pa.StructArray.from_arrays([one[each].view(np.int64), two[each].view(np.int64)], ["one", "two"])
        yield pa.record_batch({
            "name": whole[0].view(np.int64), "other": whole[1].view(np.int64), "doc_id": ids[text],
            "print": _prints(block, words)[text].view(np.int64), "starts": starts, "size": size,
            "passages": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), passages)})


def repeats(stretch: pa.Table) -> pa.RecordBatch:
    """Build the suffix tree of whole groups of stretches down to PASSAGE_WORDS.

    Each level splits the nodes by the next words; suffixes in a node with a single document
    are leaves and go no deeper. Returns the stretches of passage starts that lie in a node
    50 words deep with a smaller document.
    """
    column = stretch["text"].combine_chunks()
    block = next(blocks(column, limit=1 << 62))
    words, ids = word_hashes(block), stretch["doc_id"].to_numpy()
    size = np.diff(block.of_text) - PASSAGE_WORDS + 1
    owner = np.repeat(np.arange(len(size)), size)
    suffix = np.arange(size.sum()) + np.repeat(block.of_text[:-1] - np.cumsum(size) + size, size)
    node = stretch["gram"].to_numpy().view(np.uint64)[owner]
    depth, length = 0, 16
    spans = names(words, length)
    while len(suffix):
        order = np.argsort(node, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(node[order]) != 0]))
        groups = np.diff(np.append(first, len(order)))
        low = np.repeat(np.minimum.reduceat(ids[owner[order]], first), groups)
        high = np.repeat(np.maximum.reduceat(ids[owner[order]], first), groups)
        if depth == PASSAGE_WORDS:
            again = np.sort(order[ids[owner[order]] > low])
            suffix, owner = suffix[again], owner[again]
            break
        inner = np.sort(order[low < high])
        suffix, owner, node = suffix[inner], owner[inner], node[inner]
        if depth + length > PASSAGE_WORDS:
            length = PASSAGE_WORDS - depth
            spans = names(words, length)
        node = mix(node * _STEP + spans[suffix + depth])
        depth += length
    new = np.flatnonzero(np.concatenate([[True], (np.diff(suffix) != 1) | (np.diff(owner) != 0)])[:len(suffix)])
    last = np.append(new[1:], len(suffix))[:len(new)] - 1
    shift = stretch["start"].to_numpy()[owner[new]] - block.of_text[owner[new]]
    return pa.record_batch({"doc_id": ids[owner[new]], "print": stretch["print"].to_numpy()[owner[new]],
                            "start": suffix[new] + shift, "stop": suffix[last] + shift + PASSAGE_WORDS})


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over rows that come in the order of their grams."""
    waiting, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.nbytes
        if size >= TREE_BYTES:
            table = pa.Table.from_batches(waiting)
            grams = table["gram"].to_numpy()
            whole = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if grams[0] != grams[-1] else 0
            if whole:
                yield repeats(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
            size = 0
    if waiting:
        yield repeats(pa.Table.from_batches(waiting))


def common_spans(texts: DataFrame, common: Broadcast) -> DataFrame:
    """Repeated word ranges in the stretches whose gram is too common for one tree.

    Copies of a stretch count once: all but those of the smallest document repeat as a whole,
    and only one of them is split into passages to look for still smaller documents.
    """
    rows = texts.mapInArrow(lambda batches: _common(common.value[1], batches),
                            "name long, other long, doc_id long, print long, starts array<long>, size long, "
                            "passages array<struct<one long, two long>>")
    key, passage = ["name", "other"], ["one", "two"]
    kinds = cut_lineage(rows.groupBy(*key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                               F.first("passages").alias("passages")))
    passages = kinds.select(*key, "low", F.posexplode("passages").alias("at", "passage")).select("*", "passage.*")
    first = passages.groupBy(*passage).agg(F.min("low").alias("least"), F.max("low").alias("most")).where("least < most")
    earlier = (passages.join(first, passage).where("least < low")
               .groupBy(*key).agg(F.sort_array(F.collect_set("at")).alias("at")))
    # Neighbouring passages as one range: its first ones with its last ones.
    earlier = earlier.select(*key, F.expr("""arrays_zip(filter(at, a -> NOT array_contains(at, a - 1)),
                                                        filter(at, a -> NOT array_contains(at, a + 1)))""")
                             .cast("array<struct<first int, last int>>").alias("earlier"))
    again = cut_lineage(kinds.join(earlier, key, "left").where("low < high OR earlier IS NOT NULL")
                        .select(*key, "low", "earlier"))
    found = rows.drop("passages").join(broadcast_if_small(again, BROADCAST_DOCUMENTS), key)
    ranges = f"""CASE WHEN doc_id > low THEN array(struct(0L AS first, size - 1 AS last))
                 ELSE CAST(earlier AS array<struct<first long, last long>>) END"""
    spans = F.expr(f"""flatten(transform(starts, s -> transform(ranges, r -> struct(
                       print, s + r.first AS start, s + r.last + {PASSAGE_WORDS} AS stop))))""")
    return found.withColumn("ranges", F.expr(ranges)).where("ranges IS NOT NULL").select("doc_id", spans.alias("spans"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Word ranges of documents that an earlier document has too: rows of doc_id and spans (print, start, stop)."""
    spark = texts.sparkSession
    grams = cut_lineage(texts.mapInArrow(_grams, "gram long, doc_id long").groupBy("gram")
                        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
                        .where("low < high").select("gram", "n"))
    hot = grams.where(F.col("n") > PART_STRETCHES)
    common = membership_filter(hot, "gram", 20)
    shared = spark.sparkContext.broadcast((membership_filter(grams, "gram"), common))
    rows = texts.mapInArrow(lambda batches: _texts(*shared.value, batches),
                            "gram long, doc_id long, print long, start long, text binary")
    spans = rows.repartition("gram").sortWithinPartitions("gram").mapInArrow(_trees, SPANS)
    spans = spans.select("doc_id", F.array(F.struct("print", "start", "stop")).alias("spans"))
    return spans.unionByName(common_spans(texts, shared)) if common.any() else spans


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans in order, those that overlap or touch as one."""
    for batch in batches:
        out = []
        for spans in batch["spans"].to_pylist():
            merged: list[dict] = []
            for span in sorted(spans, key=lambda s: (s["print"], s["start"])):
                if merged and merged[-1]["print"] == span["print"] and span["start"] <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                else:
                    merged.append(span)
            out.append(merged)
        yield pa.record_batch({"span_id": batch["doc_id"], "spans": pa.array(out, batch["spans"].type)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its spans."""
    for batch in batches:
        for block in blocks(batch["text"]):
            spans, prints = batch["spans"][block.first:block.first + block.texts], None
            texts, removed = [], []
            for i, found in enumerate(spans.to_pylist()):
                data = block.data[block.bounds[i]:block.bounds[i + 1]].tobytes()
                words = data.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found:
                    prints = _prints(block, word_hashes(block)).view(np.int64) if prints is None else prints
                    for span in found:
                        if span["print"] == prints[i]:
                            gone[span["start"]] += 1
                            gone[span["stop"]] -= 1
                    gone = np.cumsum(gone) > 0
                    words = [w for w, out in zip(words, gone.tolist()) if not out]
                removed.append(int(gone.sum()))
                texts.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": batch["doc_id"][block.first:block.first + block.texts], "n_words": np.diff(block.of_text),
                "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages of 50 words that a document with a smaller id has.

    All words of such a passage go; passages are judged on the texts as given. Null and empty
    texts have no words. Rows that repeat an id count as one document, which never removes its
    own passages; documents without an id come after all others.

    Returns doc_id, n_words, n_removed and kept (the words that stay, with a space between).
    Lowers the session's limit on the bytes of an Arrow batch to BATCH_BYTES.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    texts = texts_of(docs, id_column, text_column)
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = cut_lineage(spans.mapInArrow(_joined_up, "span_id long, spans array<struct<print long, start long, stop long>>"))
    spans = broadcast_if_small(spans, BROADCAST_DOCUMENTS)
    found = texts.join(spans, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("span_id"), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages: word counts and a digest of what stays."""
    kept = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
