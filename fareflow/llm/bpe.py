"""Byte-pair encoding and decoding with a word lexicon.

The corpus' frequent words are encoded once and compiled into a lexicon that every task
maps into memory; all other words are merged pair by pair. Supported are tokenizer files of
the BPE kind with an end-of-word suffix, lower-case normal form and byte-level symbols.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm.lexicon import Lexicon, compile_lexicon
from fareflow.llm.tables import most_frequent, open_store, texts_of
from fareflow.session import run_folder, write_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Most words in the lexicon, and most other words that a task remembers at a time.
LEXICON_WORDS = 100_000
REMEMBERED_WORDS = 200_000
#: Texts are encoded together up to so many characters.
SLICE_CHARS = 1 << 20
#: Longer words are merged with a heap instead of a scan for the best pair.
SCAN_SYMBOLS = 200
#: At least so many words of equal length are merged side by side.
SIDE_BY_SIDE = 16
#: Characters whose normal form doesn't depend on the neighbours or the Unicode version.
PLAIN = regex.compile(r"[\x00-\u036f\u0400-\u0557\u1e00-\u206f\u20a0-\u20bf\u2100-\ua7ca\uac00-\ud7a3]*+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabularies of byte-level BPE."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Coder:
    """Encodes and decodes with one tokenizer file; what it needs is built on first use."""

    def __init__(self, definition: str, lexicon: str | None = None):
        self.definition, self.lexicon_name = definition, lexicon

    def __getstate__(self):
        return {"definition": self.definition, "lexicon_name": self.lexicon_name}

    @cached_property
    def parts(self) -> dict:
        parts = json.loads(self.definition)
        model, steps = parts["model"], [x["type"] for x in parts["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer isn't a lower-case BPE with an end-of-word suffix")
        return parts

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(self.parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    @cached_property
    def special(self) -> dict[str, bytes]:
        return {x["content"]: np.int32(x["id"]).tobytes() for x in self.parts["added_tokens"]}

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    @cached_property
    def symbols(self) -> tuple[list[int], list[int]]:
        """Id of each byte within a word and at its end."""
        vocab, end = self.parts["model"]["vocab"], self.parts["model"]["end_of_word_suffix"]
        return [vocab[c] for c in byte_symbols()], [vocab[c + end] for c in byte_symbols()]

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and result of each pair of ids that merges."""
        vocab = self.parts["model"]["vocab"]
        return {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(self.parts["model"]["merges"])}

    @cached_property
    def merge_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of ids that merge, in order; their ranks; and the result of each rank (the last: none)."""
        pairs = np.array([(a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items()] + [(1 << 62, len(self.merges))])
        pairs = pairs[np.argsort(pairs[:, 0])]
        return pairs[:, 0].copy(), pairs[:, 1].copy(), np.array([new for _, new in self.merges.values()])

    @cached_property
    def lexicon(self) -> Lexicon | None:
        return Lexicon(SparkFiles.get(self.lexicon_name)) if self.lexicon_name else None

    @cached_property
    def remembered(self) -> dict[str, bytes]:
        return {}

    def merged(self, word: bytes) -> list[int]:
        """Ids of a word: the pair of lowest rank merges first, the leftmost of equal ones."""
        inner, last = self.symbols
        ids = [*(inner[b] for b in word[:-1]), last[word[-1]]]
        if len(ids) > SCAN_SYMBOLS:
            return self._merged_long(ids)
        get, none = self.merges.get, (1 << 60, 0)
        pairs = [get(p, none) for p in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) is not none:
            i = pairs.index(best)
            ids[i:i + 2] = [best[1]]
            del pairs[i]
            if i:
                pairs[i - 1] = get((ids[i - 1], ids[i]), none)
            if i < len(pairs):
                pairs[i] = get((ids[i], ids[i + 1]), none)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        get, n = self.merges.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, new, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (found := get((ids[left], ids[right]))):
                    heapq.heappush(heap, (*found, left, ids[left], ids[right]))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; pairs that don't merge come after all others."""
        pairs, ranks, results = self.merge_table
        wanted = left << 32 | right
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, ranks[at], len(results))

    def merged_together(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids as 32-bit integers, as ``merged`` gives them.

        Words of equal length are the rows of a matrix. Each step merges one pair in every row,
        so all rows stay equally long until they are done.
        """
        lengths: dict[int, list[bytes]] = {}
        for word in words:
            lengths.setdefault(len(word), []).append(word)
        inner, last = map(np.array, self.symbols)
        results = self.merge_table[2]
        for length, group in lengths.items():
            if length > SCAN_SYMBOLS or len(group) < SIDE_BY_SIDE:
                yield from ((word, np.array(self.merged(word), "<i4").tobytes()) for word in group)
                continue
            data = np.frombuffer(b"".join(group), np.uint8).reshape(-1, length)
            ids = np.concatenate([inner[data[:, :-1]], last[data[:, -1:]]], 1)
            ranks = np.full(ids.shape, len(results))  # of each id with the next one
            ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
            word = np.arange(len(group))
            while len(word):
                at = ranks.argmin(1)
                best = ranks[np.arange(len(at)), at]
                done = best == len(results)
                size, ready = 4 * ids.shape[1], ids[done].astype("<i4").tobytes()
                yield from ((group[w], ready[n * size:(n + 1) * size]) for n, w in enumerate(word[done].tolist()))
                word, ids, ranks, at, best = (x[~done] for x in (word, ids, ranks, at, best))
                column = np.arange(ids.shape[1] - 1)
                column = column + (column > at[:, None])
                ids, ranks = np.take_along_axis(ids, column, 1), np.take_along_axis(ranks, column, 1)
                row = np.arange(len(at))
                ids[row, at], ranks[row, at] = results[best], len(results)
                for has, first in ((at > 0, at - 1), (at < ids.shape[1] - 1, at)):
                    r, first = row[has], first[has]
                    ranks[r, first] = self._ranks(ids[r, first], ids[r, first + 1])

    def words(self, text: str) -> list[str]:
        """Words of the text's normal form."""
        if PLAIN.fullmatch(text):
            return self.pattern.findall(unicodedata.normalize("NFC", text).lower())
        # Rare characters: the library's own Unicode tables decide.
        text, back = self.library.normalizer.normalize_str(text), {c: b for b, c in enumerate(byte_symbols())}
        return [bytes(back[c] for c in w).decode() for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers; each new word of the texts is looked up or merged once."""
        pieces = [self.special_pattern.split(t) if any(x in t for x in self.special) else [t] for t in texts]
        words = [[self.words(x) for x in parts[::2]] for parts in pieces]
        known = self.remembered
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        new = list({word for parts in words for part in parts for word in part if word not in known})
        data = [word.encode() for word in new]
        found = self.lexicon.find_all(data) if self.lexicon else [None] * len(new)
        known.update((word, ids) for word, ids in zip(new, found) if ids is not None)
        unseen = [word for word, ids in zip(data, found) if ids is None]
        known.update((word.decode(), ids) for word, ids in self.merged_together(unseen))
        out = []
        for parts, found in zip(pieces, words):
            ids = [b"".join(map(known.__getitem__, part)) for part in found]
            for n, name in enumerate(parts[1::2]):
                ids[n] += self.special[name]
            out.append(b"".join(ids))
        return out

    @cached_property
    def tokens(self) -> pa.Array:
        """Each id's token as text."""
        names = {i: t for t, i in self.parts["model"]["vocab"].items()}
        names |= {x["id"]: x["content"] for x in self.parts["added_tokens"]}
        return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def _slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in slices of about ``limit`` bytes or list values of a column."""
    first, size = 0, 0
    lengths = (pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length)(batch[column])
    for n, length in enumerate(lengths.to_pylist(), 1):
        size += length or 0
        if size >= limit or n == batch.num_rows:
            yield batch.slice(first, n - first)
            first, size = n, 0


def _count(coder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch["text"]:
            counts.update(coder.words(text.as_py().decode()))
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def _encode(coder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch, "text", SLICE_CHARS):
            ids = coder.ids([x.as_py().decode() for x in part["text"]])
            bounds = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(bounds, values)})


def decoded(coder: Coder, ids: pa.ListArray) -> pa.Array:
    """Texts of lists of ids: their tokens with a space in between."""
    return _joined(ids, coder.tokens.take(ids.flatten()))


def _joined(lists: pa.ListArray, texts: pa.Array) -> pa.Array:
    bounds = np.cumsum([0, *lists.value_lengths().to_pylist()])
    texts = pa.LargeListArray.from_arrays(bounds, texts.cast(pa.large_string()))
    return pc.binary_join(texts, pa.scalar(" ", pa.large_string()))


def frequent_words(docs: DataFrame, coder: Coder, limit: int = LEXICON_WORDS, text_column: str = "text") -> list[str]:
    """The words that occur most often in all texts, ``limit`` at most."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(coder)
    texts = docs.select(F.coalesce(docs[text_column].cast("string"), F.lit("")).cast("binary").alias("text"))
    counts = (texts.mapInArrow(lambda batches: _count(shared.value, batches), "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    counts = write_table(counts, run_folder(spark, "word-counts"))
    return [r["word"] for r in most_frequent(counts, limit).select("word").collect()]


def corpus_coder(docs: DataFrame, tokenizer: str, text_column: str = "text") -> Coder:
    """A coder whose lexicon has the frequent words of ``docs``; ``tokenizer`` is a file's path."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        coder = Coder(file.read())
    words = frequent_words(docs, coder, text_column=text_column)
    folder = run_folder(spark, "lexicon")
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{folder.rsplit('/', 1)[-1]}.bin"
    with store.open_output_stream(f"{path}/{name}", compression=None) as file:
        file.write(compile_lexicon({w.encode(): coder.merged(w.encode()) for w in words}))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return Coder(coder.definition, name)


def encode(docs: DataFrame, coder: Coder, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids (``ids``) of every document, as the tokenizers library gives them.

    No special tokens are added; their names in a text become their ids. Null and empty texts
    have no ids. Each row is encoded by itself, so ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    return texts_of(docs, id_column, text_column).mapInArrow(
        lambda batches: _encode(shared.value, batches), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, coder: Coder) -> DataFrame:
    """Texts of token ids (doc_id, ids): each token's text, with a space in between."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "ids", SLICE_CHARS // 4):
                yield pa.record_batch({"doc_id": part["doc_id"], "text": decoded(shared.value, part["ids"]).cast(pa.string())})
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def _digests(coder: Coder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha256 = lambda texts: pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in texts], pa.string())
    for batch in batches:
        for part in _slices(batch, "ids", SLICE_CHARS // 4):
            numbers = _joined(part["ids"], part["ids"].flatten().cast(pa.string()))
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_tokens": part["ids"].value_lengths().cast(pa.int64()),
                "ids_sha256": sha256(numbers), "decoded_sha256": sha256(decoded(coder, part["ids"]))})


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts, and digests of ids and texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coder = corpus_coder(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    shared = spark.sparkContext.broadcast(coder)
    return encode(docs, coder).mapInArrow(lambda batches: _digests(shared.value, batches),
                                          "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
