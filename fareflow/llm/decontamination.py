"""Benchmark texts in documents, found with the q-gram lemma.

A text of m bytes that occurs with at most k edits shares at least m - q + 1 - k * q of its
q-grams with the document, all near one diagonal. Shared q-grams are counted in overlapping
bands of diagonals; bands below that bound can't hold an occurrence, the others are verified
by alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.tables import texts_of, without
from fareflow.llm.words import HashIndex, eight_bytes, mix

#: Bytes of a q-gram (8 to 16), and the share of a benchmark text's bytes that may differ.
Q = 12
EDIT_SHARE = 0.07
#: Benchmark texts are sent to the executors in blocks of so many bytes, one scan for each.
BENCHMARK_BYTES = 16 << 20
#: Documents are scanned together up to so many bytes.
SCAN_BYTES = 2 << 20

HITS = "doc_id long, item_id long, start long, end long, edits long"


def normal_form(text: bytes) -> bytes:
    """Letters of any script without their case, one space for each run of white space.

    Case folding also joins letters that lower-casing leaves apart (ß and SS, ς and σ), so a
    text and its upper-case copy have the same form. Bytes that aren't UTF-8 stay as they are.
    """
    if not text.isascii():
        text = text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
    return b" ".join(text.lower().split())


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position; ``data`` ends with 8 bytes of padding."""
    view = eight_bytes(data)
    n = max(0, len(data) - 8 - Q + 1)
    return mix(view[:n] * np.uint64(0x9E3779B97F4A7C15) + view[Q - 8:Q - 8 + n])


class Benchmark:
    """The q-grams of benchmark texts and where they occur."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        # The largest budget at which an occurrence still shares a q-gram for certain.
        self.edits = np.maximum(0, np.minimum((sizes * EDIT_SHARE).astype(int), (sizes - Q) // Q))
        self.least = sizes - Q + 1 - self.edits * Q
        self.short = [i for i, t in enumerate(self.texts) if 0 < len(t) < Q]
        grams = [_grams(np.frombuffer(t + bytes(8), np.uint8)) for t in self.texts]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(keys, kind="stable")
        self.item, self.place = item[order], place[order]
        distinct, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.index = HashIndex(distinct)
        self.seen = np.zeros(1 << 20, bool)  # a first look that fits the processor's cache
        self.seen[(distinct >> np.uint64(44)).astype(np.int64)] = True

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``data``, item and position in the item of each shared q-gram."""
        grams = _grams(data)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(44)).astype(np.int64)])
        found = self.index.find(grams[at])
        at, found = at[found >= 0], found[found >= 0]
        times = self.count[found]
        row = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[row], self.place[row]


def aligned(item: bytes, text: bytes, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Best occurrence of ``item`` that starts and stays between two diagonals of ``text``.

    Returns edits, start and end, or None if more than ``budget`` edits are needed.
    """
    exact = text.find(item, max(0, low), high + len(item) + 1)
    if exact >= 0:
        return 0, exact, exact + len(item)
    # Costs are kept for the text positions low+i .. high+i after i bytes of the item; the
    # low digits carry the start, so the smallest number has the fewest edits.
    width, scale = high - low + 1, 1 << 40
    at = np.arange(width)
    padded = np.full(width + len(item), -1, np.int16)
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low:max(a, b) - low] = np.frombuffer(text, np.uint8)[a:max(a, b)]
    inside = (at + low >= 0) & (at + low <= len(text))
    far = (budget + 1) * scale
    cost = np.where(inside, at, far)
    for i, byte in enumerate(item):
        new = cost + scale * (padded[i:i + width] != byte)
        new[:-1] = np.minimum(new[:-1], cost[1:] + scale)
        cost = np.minimum.accumulate(new - at * scale) + at * scale
        if cost.min() >= far:
            return None
    inside = (at + low + len(item) >= 0) & (at + low + len(item) <= len(text))
    best = int(np.argmin(np.where(inside, cost, far + scale)))
    edits, start = divmod(int(cost[best]), scale)
    return (edits, start + low, best + low + len(item)) if edits <= budget and inside[best] else None


def occurrences(texts: list[bytes], bench: Benchmark) -> Iterator[tuple[int, int, int, int, int]]:
    """Row of the text, item, start, end and edits of each benchmark text that occurs."""
    bounds = np.cumsum([0, *(len(t) for t in texts)])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    at, item, place = bench.shared(data)
    row = np.searchsorted(bounds, at, "right") - 1
    whole = at + Q <= bounds[row + 1]  # not across the end of a text
    at, item, place, row = at[whole], item[whole], place[whole], row[whole]
    width = np.maximum(1, bench.edits)[item]
    diagonal = at - bounds[row] - place
    band = diagonal // width  # each band also has the diagonals of the next
    rows = np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
    order = np.lexsort(rows[::-1])
    rows = rows[:, order]
    new = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)])) if len(order) else order
    shared = np.diff([*new, len(order)])
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for k in new[shared >= bench.least[rows[1, new]]].tolist():
        r, i, b = rows[:, k].tolist()
        step, budget = max(1, int(bench.edits[i])), int(bench.edits[i])
        if best.get((r, i), (1,))[0]:
            found = aligned(bench.texts[i], texts[r], b * step, (b + 2) * step - 1, budget)
            if found and found < best.get((r, i), (budget + 1,)):
                best[r, i] = found
    for i in bench.short:
        for r, text in enumerate(texts):
            if (start := text.find(bench.texts[i])) >= 0:
                best[r, i] = (0, start, start + len(bench.texts[i]))
    for (r, i), (edits, start, end) in sorted(best.items()):
        yield r, bench.ids[i], start, end, edits


def _scan(bench, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids, size = [], [], 0
        for n, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"]), 1):
            texts.append(normal_form(text.as_py()))
            ids.append(doc_id)
            size += len(texts[-1])
            if size >= SCAN_BYTES or n == batch.num_rows:
                found = [(ids[r], *rest) for r, *rest in occurrences(texts, bench)]
                names = ["doc_id", "item_id", "start", "end", "edits"]
                yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in range(5)], names)
                texts, ids, size = [], [], 0


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        text = normal_form(bytes(row["text"]))
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        if text:
            block.append((row["doc_id"], text))
            size += len(text)
    yield block


def benchmark_occurrences(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          block_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Benchmark texts (item_id, text) that documents hold, up to 7 % of their bytes edited.

    Case and white space don't count. One row for each pair of a document row and a
    benchmark row: doc_id, item_id, the byte range of the best occurrence in the normal
    form of the document, and its edits. Null and empty texts on either side have none.
    Benchmark texts shorter than a q-gram must occur exactly.
    """
    texts, found = texts_of(docs, id_column, text_column), []
    for block in _blocks(texts_of(benchmark, "item_id", "text"), block_bytes):
        bench = docs.sparkSession.sparkContext.broadcast(Benchmark(block))
        found.append(texts.mapInArrow(lambda batches, bench=bench: _scan(bench.value, batches), HITS))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark text occurs; those without an id stay."""
    return without(docs, benchmark_occurrences(docs, benchmark).select("doc_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark text that occurs in a document."""
    return benchmark_occurrences(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/benchmark.parquet"))
