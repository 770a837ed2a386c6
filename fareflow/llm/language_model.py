"""Scores of texts under a log-bilinear neural language model.

The model predicts each token from the two before it. Its outputs are the most frequent
words, the end of a text, and groups of all other words by their last letters. Each task
trains on its own texts by noise-contrastive estimation, and the parameters are averaged. For
scoring, matrix products give the exact normaliser of every pair of context tokens, so
log-probabilities of whole batches are sums of table entries.

Within a group, a binary tree leads to each word that is frequent enough to learn about, and
to one leaf for the rest. The context decides at each node by a log-bilinear score, so the
probabilities sum to one without a normaliser. These words also have vectors of their own as
contexts. Their number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import fold, most_frequent, summed, texts_of
from fareflow.llm.words import Block, HashIndex, blocks, eight_bytes, mix, word_hashes
from fareflow.session import run_folder, write_table

#: Fold of crc32(id) that is held out.
HELD_OUT_FOLD = 1
#: Outputs: frequent words, one end, and groups of other words.
FREQUENT, GROUPS = 895, 128
OUTPUTS = FREQUENT + 1 + GROUPS
END, START = FREQUENT, OUTPUTS  # START is only ever a context
#: Counts of so many frequent words go to every task; those of other words are joined.
SHARED_WORDS = 500_000
DIMENSIONS, NOISE, BATCH, RATE = 16, 64, 8192, 0.1
#: A task repeats its texts until it has made so many steps.
LEAST_STEPS = 150
#: Words of groups have parameters of their own from so many tokens on, or from the square root
#: of all tokens times this share if that is more: the tree then grows slower than the corpus.
OWN_LEAST, OWN_SHARE = 5, 0.01
#: The trees learn in smaller steps, as each token touches few of their rows.
TREE_BATCH = 1024
#: Rows of the tree's parameters that travel together when tasks are averaged.
SLICE_ROWS = 4096
_END_KEY = np.uint64(0x5EED)


@dataclass
class Tokens:
    """Tokens of a block, with an end after each text."""

    keys: np.ndarray
    groups: np.ndarray  # 0..GROUPS-1 by the last two bytes
    bounds: np.ndarray  # of the texts


def tokens(block: Block) -> Tokens:
    last = np.maximum(block.starts, block.starts + block.lengths - 2)
    pair = (eight_bytes(block.data)[last] & np.uint64(0xFFFF)) << np.uint64(8) | (block.lengths == 1).astype(np.uint64)
    groups = (mix(pair) >> np.uint64(57)).astype(np.int16)
    stops = block.of_text[1:]
    return Tokens(np.insert(word_hashes(block), stops, _END_KEY), np.insert(groups, stops, 0),
                  block.of_text + np.arange(block.texts + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of a partition with their counts, each once as long as memory allows."""
    def merged(parts: list[tuple]) -> tuple:
        keys, groups, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], groups[order][first], np.add.reduceat(counts[order], first)

    def rows(part: tuple) -> pa.RecordBatch:
        return pa.record_batch({"key": part[0].view(np.int64), "grp": part[1].astype(np.int32), "n": part[2]})

    parts, size = [], 0
    for batch in batches:
        for block in blocks(batch["text"], lower=True):
            found = tokens(block)
            keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
            parts.append((keys, found.groups[first], counts))
            size += len(keys)
            if size > 4_000_000:
                parts = [merged(parts)]
                if len(parts[0][0]) > 2_000_000:
                    yield rows(parts.pop())
                size = sum(len(p[0]) for p in parts)
    if parts:
        yield rows(merged(parts))


class Vocabulary:
    """Counts of the training tokens: of the frequent ones each, of the others by group."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.distinct = total[0] or 0, total[1]
        least = max(OWN_LEAST, OWN_SHARE * self.tokens ** 0.5)
        limit = max(SHARED_WORDS, 2 * counts.where(F.col("n") >= least).count())
        words = most_frequent(counts, limit).toPandas().sort_values(["n", "key"], ascending=[False, True])
        keys = words["key"].to_numpy(np.int64).view(np.uint64)
        self.index = HashIndex(keys)
        self.log_count = np.log10(words["n"].to_numpy(np.float64) + 0.5)
        short = np.flatnonzero(keys != _END_KEY)[:FREQUENT]
        self.output = np.full(len(keys) + 1, -1, np.int16)  # -1: by group; the last is for unknown words
        self.output[short] = np.arange(len(short))
        self.output[:-1][keys == _END_KEY] = END
        self.output_count = np.zeros(OUTPUTS)
        self.output_count[self.output[:-1][self.output[:-1] >= 0]] = words["n"].to_numpy()[self.output[:-1] >= 0]
        size, kinds = np.zeros(GROUPS), np.zeros(GROUPS)
        for row in counts.groupBy("grp").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
            size[row["grp"]], kinds[row["grp"]] = row["n"], row["kinds"]
        listed = words[self.output[:-1] >= 0]
        size -= np.bincount(listed["grp"], listed["n"], GROUPS)
        kinds -= np.bincount(listed["grp"], minlength=GROUPS)
        self.output_count[END + 1:] = size
        own = np.flatnonzero((self.output[:-1] < 0) & (words["n"].to_numpy() >= least))
        group, n = words["grp"].to_numpy()[own], words["n"].to_numpy(np.float64)[own]
        rest = size - np.bincount(group, n, GROUPS) + 0.5 * (kinds - np.bincount(group, minlength=GROUPS) + 1)
        self.log_rest = np.log10(rest)
        #: Leaves of the tree: the rest of each group, then the words of their own.
        self.leaf = np.full(len(keys) + 1, -1, np.int32)
        self.leaf[own] = np.arange(len(own)) + GROUPS
        self.paths, self.node_bias = tree(np.concatenate([np.arange(GROUPS), group]), np.concatenate([rest, n + 0.5]))
        self.log_all = np.log10(self.tokens + 0.5 * (self.distinct + 1))

    def outputs(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Output of each token, and its place among the frequent words or -1."""
        place = self.index.find(found.keys)
        output = self.output[place]
        return np.where(output >= 0, output, found.groups + (END + 1)), place

    def leaves(self, output: np.ndarray, place: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which tokens are in groups, and the leaf and the two context rows of each of these."""
        leaf, grouped = self.leaf[place], np.flatnonzero(output > END)
        seen = np.where(leaf >= 0, leaf + (OUTPUTS + 1 - GROUPS), output)
        before, further = (x[grouped] + len(self.node_bias) for x in contexts(seen, bounds))
        leaf = np.where(leaf >= 0, leaf, output - (END + 1))[grouped]
        return grouped, leaf, before, further + (OUTPUTS + 1 + len(self.paths) - GROUPS)


def tree(group: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Balanced binary trees over the leaves of each group.

    Returns the nodes on the way to each leaf, negative where it turns left and 0 where there is
    no choice, and each node's bias, by which leaves have their share of the group's weight.
    """
    order = np.lexsort((-weight, group))
    size = np.bincount(group, minlength=GROUPS)
    depth = np.ceil(np.log2(np.maximum(size, 1))).astype(int)
    base = np.cumsum([0, *(1 << depth)])  # node 0 of the first group is never used
    at = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    deep, start = np.repeat(depth, size), np.repeat(base[:-1], size)
    paths, bias = np.zeros((len(group), max(1, depth.max())), np.int32), np.zeros(base[-1])
    for level in range(depth.max()):
        live = np.flatnonzero(deep > level)
        node = start[live] + (1 << level) + (at[live] >> (deep[live] - level))
        right = (at[live] >> (deep[live] - level - 1) & 1).astype(bool)
        sides = [np.bincount(node[side], weight[order][live][side], len(bias)) for side in (~right, right)]
        choice = (sides[0] > 0) & (sides[1] > 0)
        bias[choice] = np.log(sides[1][choice] / sides[0][choice])
        paths[order[live], level] = np.where(choice[node], np.where(right, node, -node), 0)
    return paths, bias.astype(np.float32)


def contexts(output: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one and the one before that; START before a text."""
    before = np.concatenate([[START], output[:-1]])
    before[bounds[:-1]] = START
    further = np.concatenate([[START], before[:-1]])
    further[bounds[:-1]] = START
    return before, further


@dataclass
class LogBilinear:
    """score(w | a, b) = (embedding[a] @ near + embedding[b] @ far) . target[w] + bias[w]."""

    embedding: np.ndarray
    near: np.ndarray
    far: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> LogBilinear:
        random, d = np.random.default_rng(11), DIMENSIONS
        draw = lambda *shape: (random.normal(size=shape) * 0.3).astype(np.float32)
        bias = np.log((counts + 0.5) / (counts.sum() + 0.5 * len(counts)))
        return cls(draw(OUTPUTS + 1, d), np.eye(d, dtype=np.float32), np.eye(d, dtype=np.float32) * np.float32(0.5),
                   draw(OUTPUTS, d) * np.float32(0.1), bias.astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.embedding, self.near, self.far, self.target, self.bias]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by nearer and by further context token, and the log of each pair's normaliser."""
        near = self.embedding @ self.near @ self.target.T + self.bias
        far = self.embedding @ self.far @ self.target.T
        low, high = np.exp(near - near.max(1, keepdims=True)), np.exp(far - far.max(1, keepdims=True))
        return near, far, np.log(low @ high.T) + near.max(1)[:, None] + far.max(1)


def _summed_rows(rows: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that go to each place."""
    order = np.argsort(place, kind="stable")
    ordered = place[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[ordered[first]] = np.add.reduceat(rows[order], first)
    return out


class Trainer:
    """Noise-contrastive estimation with AdaGrad: data tokens are told from noise tokens."""

    def __init__(self, counts: np.ndarray):
        self.model = LogBilinear.start(counts)
        share = (counts + 0.5) / (counts.sum() + 0.5 * len(counts))
        self.noise, self.random = np.cumsum(share), np.random.default_rng(13)
        self.log_noise = np.log(NOISE * share).astype(np.float32)
        self.squares = [np.full_like(p, 0.1) for p in self.model.parts()]

    def step(self, word: np.ndarray, before: np.ndarray, further: np.ndarray) -> None:
        m, n = self.model, np.float32(len(word))
        drawn = np.minimum(np.searchsorted(self.noise, self.random.random(NOISE)), OUTPUTS - 1)
        a, b = m.embedding[before], m.embedding[further]
        guess = a @ m.near + b @ m.far
        real = (guess * m.target[word]).sum(1) + m.bias[word] - self.log_noise[word]
        false = guess @ m.target[drawn].T + (m.bias - self.log_noise)[drawn]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))  # how far a data token is from being told
        down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        slope = up[:, None] * m.target[word] + down @ m.target[drawn]
        target = _summed_rows(np.column_stack([up[:, None] * guess, up]), word, OUTPUTS)
        np.add.at(target, drawn, np.column_stack([down.T @ guess, down.sum(0)]))
        embedding = (_summed_rows(slope @ m.near.T, before, OUTPUTS + 1)
                     + _summed_rows(slope @ m.far.T, further, OUTPUTS + 1))
        gradients = [embedding, a.T @ slope, b.T @ slope, target[:, :-1], target[:, -1]]
        for value, square, gradient in zip(m.parts(), self.squares, gradients):
            gradient = gradient / np.sqrt(n)
            square += gradient ** 2
            value += np.float32(RATE) * gradient / np.sqrt(square)


class WordTree:
    """Log-bilinear choices at the nodes of the groups' trees, trained by AdaGrad.

    The rows of ``values`` are the nodes (a vector and a bias), then the vectors of nearer and of
    further context tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.paths, nodes = vocabulary.paths, len(vocabulary.node_bias)
        seen = OUTPUTS + 1 + len(self.paths) - GROUPS
        self.values = np.zeros((nodes + 2 * seen, DIMENSIONS + 1), np.float32)
        self.values[:nodes, -1] = vocabulary.node_bias
        self.values[nodes:, :-1] = np.random.default_rng(17).normal(size=(2 * seen, DIMENSIONS)) * 0.3

    def _choices(self, leaf: np.ndarray, before: np.ndarray, further: np.ndarray) -> tuple[np.ndarray, ...]:
        """Context vectors, nodes, their parameters, turns (1, -1 or 0) and scores for the turn taken."""
        context = self.values.take(before, 0) + self.values.take(further, 0)
        context[:, -1] = 1
        path = self.paths.take(leaf, 0)
        node, turn = np.abs(path), np.sign(path).astype(np.float32)
        vectors = self.values.take(node, 0)
        return context, node, vectors, turn, turn * np.matmul(vectors, context[:, :, None])[:, :, 0]

    def log_probability(self, *rows: np.ndarray) -> np.ndarray:
        """Natural log of each leaf's probability within its group."""
        out = np.zeros(len(rows[0]))
        for at in range(0, len(out), BATCH):
            *_, turn, score = self._choices(*(x[at:at + BATCH] for x in rows))
            out[at:at + BATCH] = -(np.logaddexp(0, -score) * np.abs(turn)).sum(1)
        return out

    def start_training(self) -> None:
        self.squares = np.full_like(self.values, 0.1)
        self.hits = np.zeros(len(self.values), np.float32)

    def step(self, leaf: np.ndarray, before: np.ndarray, further: np.ndarray) -> None:
        context, node, vectors, turn, score = self._choices(leaf, before, further)
        slope = turn / (1 + np.exp(np.clip(score, -30, 30)))
        back = np.matmul(slope[:, None, :], vectors)[:, 0]
        back[:, -1] = 0
        choice = np.flatnonzero(turn != 0)
        self._move(node.take(choice), context, choice // turn.shape[1], slope.take(choice))
        # Nearer and further tokens have rows of their own, so they can move together.
        self._move(np.concatenate([before, further]), back, np.tile(np.arange(len(back)), 2))

    def _move(self, place: np.ndarray, vectors: np.ndarray, token: np.ndarray | None = None, slope: np.ndarray | None = None) -> None:
        """Move the rows at ``place`` along their vectors, or along those of ``token`` times ``slope``."""
        if not len(place):
            return
        bits = len(place).bit_length()  # place and position as one number: they sort faster than an order of places
        ordered = np.sort(place.astype(np.int64) << bits | np.arange(len(place)))
        order, place = ordered & (1 << bits) - 1, ordered >> bits
        first = np.flatnonzero(np.diff(place, prepend=-1))
        rows, times = place[first], np.diff(first, append=len(order)).astype(np.float32)
        gradient = vectors.take(order if token is None else token[order], 0)
        if slope is not None:
            gradient *= slope[order][:, None]
        gradient = np.add.reduceat(gradient, first) / np.sqrt(times)[:, None]
        squares = self.squares.take(rows, 0) + gradient ** 2
        self.squares[rows] = squares
        self.values[rows] = self.values.take(rows, 0) + np.float32(RATE) * gradient / np.sqrt(squares)
        self.hits[rows] += times

    def slices(self) -> Iterator[pa.RecordBatch]:
        """The parameters times their hits, and the hits, in slices of rows."""
        for part, at in enumerate(range(0, len(self.values), SLICE_ROWS)):
            hits = self.hits[at:at + SLICE_ROWS, None].astype(np.float64)
            value = np.hstack([self.values[at:at + SLICE_ROWS] * hits, hits])
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "value": pa.array([value.tobytes()], pa.binary())})


def _train_tree(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parameters of the words' trees, trained on a partition."""
    tree, random, steps, kept = WordTree(vocabulary), np.random.default_rng(19), 0, []
    tree.start_training()

    def learn(rows: np.ndarray) -> int:
        rows = rows[:, random.permutation(rows.shape[1])]
        for at in range(0, rows.shape[1], TREE_BATCH):
            tree.step(*rows[:, at:at + TREE_BATCH])
        return -(-rows.shape[1] // TREE_BATCH)

    for batch in batches:
        for block in blocks(batch["text"], lower=True):
            found = tokens(block)
            _, *rows = vocabulary.leaves(*vocabulary.outputs(found), found.bounds)
            steps += learn(np.stack(rows))
            if steps < LEAST_STEPS:
                kept.append(np.stack(rows))
    if steps:
        while steps < LEAST_STEPS:
            steps += learn(np.concatenate(kept, 1))
        yield from tree.slices()


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each slice over the tasks, weighted by hits; rows without hits are not a number."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, value in zip(batch["part"].to_pylist(), batch["value"]):
            value = np.frombuffer(value.as_py(), np.float64)
            total[part] = total[part] + value if part in total else value
    for part, value in total.items():
        value = value.reshape(-1, DIMENSIONS + 2)
        with np.errstate(invalid="ignore"):
            mean = (value[:, :-1] / value[:, -1:]).astype(np.float32)
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "value": pa.array([mean.tobytes()], pa.binary())})


def train_word_tree(texts: DataFrame, vocabulary: Vocabulary) -> WordTree:
    """Average of the tasks' trees, each row weighted by how often a task met it."""
    shared, schema = texts.sparkSession.sparkContext.broadcast(vocabulary), "part int, value binary"
    parts = texts.mapInArrow(lambda batches: _train_tree(shared.value, batches), schema)
    out = WordTree(vocabulary)
    for row in parts.repartition("part").mapInArrow(_averaged, schema).toLocalIterator():
        mean = np.frombuffer(row["value"], np.float32).reshape(-1, DIMENSIONS + 1)
        rows = out.values[row["part"] * SLICE_ROWS:][:len(mean)]
        rows[...] = np.where(np.isnan(mean), rows, mean)
    return out


def _train(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parameters trained on a partition, times its tokens, and the number of tokens."""
    trainer, seen, steps, kept = Trainer(vocabulary.output_count), 0, 0, []
    for batch in batches:
        for block in blocks(batch["text"], lower=True):
            found = tokens(block)
            output, _ = vocabulary.outputs(found)
            rows = np.stack([output, *contexts(output, found.bounds)]).astype(np.int16)
            seen += rows.shape[1]
            rows = rows[:, trainer.random.permutation(rows.shape[1])]
            for at in range(0, rows.shape[1], BATCH):
                trainer.step(*rows[:, at:at + BATCH])
                steps += 1
            if steps < LEAST_STEPS:
                kept.append(rows)
    if seen:
        rows = np.concatenate(kept, 1) if kept and steps < LEAST_STEPS else None
        while steps < LEAST_STEPS:
            for at in range(0, rows.shape[1], BATCH):
                trainer.step(*rows[:, at:at + BATCH])
                steps += 1
        flat = np.concatenate([p.ravel() for p in trainer.model.parts()]).astype(np.float64)
        yield pa.record_batch({"value": pa.array([np.append(flat * seen, seen).tobytes()], pa.binary())})


def train_language_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Average of the tasks' parameters, weighted by their tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    total = summed(texts.mapInArrow(lambda batches: _train(shared.value, batches), "value binary"))
    model = LogBilinear.start(vocabulary.output_count)
    if np.ndim(total):
        flat, at = (total[:-1] / total[-1]).astype(np.float32), 0
        for part in model.parts():
            part[...] = flat[at:at + part.size].reshape(part.shape)
            at += part.size
    return model


def _score(vocabulary: Vocabulary, tables: tuple, words: WordTree, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each text over the tokens with shared counts, and the keys of the others."""
    near, far, normaliser = tables
    for batch in batches:
        first = 0
        for block in blocks(batch["text"], lower=True):
            found = tokens(block)
            output, place = vocabulary.outputs(found)
            before, further = contexts(output, found.bounds)
            model = (near[before, output] + far[further, output] - normaliser[before, further]) / np.log(10)
            known = place >= 0
            count = np.where(known, np.append(vocabulary.log_count, 0.0)[place], 0.0)
            grouped, leaf, *pair = vocabulary.leaves(output, place, found.bounds)
            rest = count[grouped] - vocabulary.log_rest[np.minimum(leaf, GROUPS - 1)]
            model[grouped] += words.log_probability(leaf, *pair) / np.log(10) + np.where(leaf < GROUPS, rest, 0.0)
            add = lambda x: np.add.reduceat(x, found.bounds[:-1])  # each text has its end at least
            rare = np.concatenate([[0], np.cumsum(~known)])[found.bounds].astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"][first:first + block.texts], "n_tokens": np.diff(found.bounds),
                "n_known": add(known.astype(np.int64)), "base_sum": add(count - vocabulary.log_all), "model_sum": add(model),
                "rare": pa.ListArray.from_arrays(rare, found.keys[~known].view(np.int64))})
            first += block.texts


def language_model_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every document, learnt from the folds that aren't held out.

    Tokens are words in lower case (A-Z only) and one end per text. ``base_score`` takes each
    token by its smoothed frequency alone, ``score`` is the neural model's. Null and empty
    texts have just their end. Rows are scored by themselves, so ids may repeat; a null id
    belongs to fold 0. With nothing to learn from, all words are unknown.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_column, text_column)
    training = texts.where(fold("doc_id") != HELD_OUT_FOLD)
    counts = write_table(training.mapInArrow(_count, "key long, grp int, n long")
                         .groupBy("key").agg(F.max("grp").alias("grp"), F.sum("n").alias("n")),
                         run_folder(spark, "token-counts"))
    vocabulary = Vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, train_language_model(training, vocabulary).tables(),
                                            train_word_tree(training, vocabulary)))

    sums = texts.mapInArrow(lambda batches: _score(*shared.value, batches),
                            "doc_id long, n_tokens long, n_known long, base_sum double, model_sum double, rare array<long>")
    sums = write_table(sums.withColumn("row", F.monotonically_increasing_id()), run_folder(spark, "text-scores"))
    rare = (sums.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum")))
    more = F.coalesce("rare_sum", F.lit(0.0))
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", (fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_sum") + more).alias("base_score"), (F.col("model_sum") + more).alias("score"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents."""
    return language_model_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
