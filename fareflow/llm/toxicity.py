"""Toxicity learnt from confirmed examples and unlabelled text.

Only some toxic texts are known as such and no text is known to be clean, so the classifier
is fitted with the non-negative risk of positive-unlabelled learning: all other texts count
as clean, less what the toxic ones hidden among them contribute. How many are hidden is
estimated from the texts themselves.
Features are the beginnings of words, which also catches inflected and joined-up insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import fold, summed, texts_of
from fareflow.llm.words import Block, blocks, eight_bytes, mix, word_hashes
from fareflow.session import run_folder, write_table

#: Documents that training reads, about: half of them confirmed toxic, half others. Larger
#: tables are sampled by a hash of the id.
MAX_TEXTS = 50_000
#: Lengths in bytes of the word beginnings; whole words are a feature too.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Features are hashed into 2**HASH_BITS places; the most telling ones stay.
HASH_BITS, SELECTED = 18, 4096
#: A feature must begin words of at least so many confirmed toxic texts.
LEAST_TEXTS = 3
#: Tasks over which the training texts are spread.
TRAINING_TASKS = 24
STEPS, RATE, PENALTY = 400, 0.05, 1e-3
#: Penalty of the classifiers that only estimate how many toxic texts are hidden.
ESTIMATE_PENALTY = 5e-3
THRESHOLD = 0.5


def places(block: Block) -> np.ndarray:
    """Hashed features of each word, one row for each word.

    Beginnings are taken from the word without leading punctuation being cut; a word shorter
    than a beginning gives the word itself.
    """
    loads = eight_bytes(block.data)[block.starts]
    out = [word_hashes(block)]
    for n in BEGINNINGS:
        size = np.minimum(block.lengths, n).astype(np.uint64)
        out.append(mix(loads & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * size))))
    return (np.stack(out, 1) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _present(block: Block, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of the features that ``number`` maps to 0 or more."""
    found = number[places(block)]
    word, at = np.nonzero(found >= 0)
    size = int(number.max(initial=0)) + 1
    keys, counts = np.unique(block.text_of_word()[word] * size + found[word, at], return_counts=True)
    return keys // size, keys % size, np.log1p(counts)


@dataclass
class ToxicityModel:
    number: np.ndarray  # of each hashed place, its feature or -1
    weights: np.ndarray  # of the features, then the constant

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text (binary)."""
        out = [np.zeros(0)]
        for block in blocks(column, lower=True):
            text, feature, value = _present(block, self.number)
            out.append(_sigmoid(np.bincount(text, self.weights[feature] * value, block.texts) + self.weights[-1]))
        return np.concatenate(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Examples:
    """Sparse rows (text, feature, value) of texts, of which ``toxic`` marks the confirmed ones."""
    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    toxic: np.ndarray
    features: int

    def raw(self, weights: np.ndarray) -> np.ndarray:
        """Log-odds of being toxic for each text."""
        return np.bincount(self.text, weights[self.feature] * self.value, len(self.toxic)) + weights[-1]

    def half(self, number: int) -> Examples:
        """Every other text."""
        inside = self.text % 2 == number
        return Examples(self.text[inside] // 2, self.feature[inside], self.value[inside], self.toxic[number::2], self.features)


def fit_weights(rows: Examples, confirmed: float, hidden: float, penalty: float = PENALTY) -> np.ndarray:
    """Minimise the non-negative risk of a logistic classifier.

    ``confirmed`` is the share of confirmed toxic texts in the corpus, ``hidden`` the share of
    toxic ones among all others.
    """
    weights, first, second = (np.zeros(rows.features + 1) for _ in range(3))
    if not rows.toxic.any():
        return np.append(weights[:-1], -30.0)
    prior = min(max(confirmed + (1 - confirmed) * hidden, 1e-6), 1 - 1e-6)
    weights[-1] = np.log(prior / (1 - prior))
    known = rows.toxic / rows.toxic.sum()
    clean = (1 - confirmed) * (~rows.toxic / max(1, (~rows.toxic).sum()) - hidden * known)
    for step in range(1, STEPS + 1):
        raw = rows.raw(weights)
        chance = _sigmoid(raw)
        slope = clean * chance  # of the risk of calling clean texts toxic
        # Below zero that risk only shows overfitting: step back from it alone.
        slope = slope - prior * known * (1 - chance) if clean @ np.logaddexp(0, raw) >= 0 else -slope
        gradient = np.append(np.bincount(rows.feature, slope[rows.text] * rows.value, rows.features), slope.sum())
        gradient[:-1] += penalty * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        weights = weights - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def hidden_share(rows: Examples) -> float:
    """Estimate the share of toxic texts among those that aren't confirmed, 0.5 at most.

    Each half is scored by a classifier of confirmed against other texts that was fitted on the
    other half. Above any score there are at least as many of the hidden toxic texts, in
    proportion, as of the confirmed ones; the score with the tightest bound gives the share.
    """
    if not rows.features or not rows.toxic.any() or rows.toxic.all():
        return 0.0
    score = np.zeros(len(rows.toxic))
    for number in (0, 1):
        score[number::2] = rows.half(number).raw(fit_weights(rows.half(1 - number), 0.5, 0.0, ESTIMATE_PENALTY))
    known, others = np.sort(score[rows.toxic]), np.sort(score[~rows.toxic])
    of_known = 1 - np.searchsorted(known, known) / len(known)
    of_others = 1 - np.searchsorted(others, known) / len(others)
    error = lambda share, n: 2 * np.sqrt((share * (1 - share) + 1 / n) / n)
    bound = (of_others + error(of_others, len(others))) / np.maximum(of_known - error(of_known, len(known)), 1e-9)
    best = np.argmin(bound)
    return float(min(0.5, of_others[best] / of_known[best]))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the other and of the confirmed toxic texts, the number that has each hashed feature."""
    total = np.zeros((2, 1 << HASH_BITS))
    for batch in batches:
        toxic, first = batch["toxic"].to_numpy(zero_copy_only=False), 0
        for block in blocks(batch["text"], lower=True):
            found = places(block)
            keys = np.unique((block.text_of_word()[:, None] << HASH_BITS) + found)
            marks = toxic[first:first + block.texts][keys >> HASH_BITS]
            for i, part in enumerate((keys[~marks], keys[marks])):
                total[i] += np.bincount(part & ((1 << HASH_BITS) - 1), minlength=1 << HASH_BITS)
            first += block.texts
    yield pa.record_batch({"value": pa.array([total.tobytes()], pa.binary())})


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Fit on documents outside fold 0, ``max_texts`` at most or so.

    Labels (doc_id, label) only tell which documents are confirmed as toxic (1); all others
    are unlabelled text, whether they have another label or none.
    """
    spark = docs.sparkSession
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(1_000_000))
    docs, labels = docs.where(fold("doc_id") != 0), labels.where("label = 1 AND doc_id IS NOT NULL")
    toxic = labels.select(F.col("doc_id").cast("long").alias("toxic_id")).where(fold("toxic_id") != 0).distinct()
    known, total = toxic.count(), docs.count()
    of_known, of_others = (int(1_000_000 * min(1.0, max_texts / 2 / max(1, n))) for n in (known, total))
    # Either share of the confirmed ids is at most half of ``max_texts``.
    toxic = F.broadcast(toxic.where(place("toxic_id") < max(of_known, of_others)))
    texts = docs.where(place("doc_id") < max(of_known, of_others)).join(toxic, F.col("doc_id") == F.col("toxic_id"), "left")
    texts = texts.where(place("doc_id") < F.when(F.col("toxic_id").isNotNull(), of_known).otherwise(of_others))
    # Few enough for a few tasks, each of which then sends one array of counts.
    texts = write_table(texts.select("text", F.col("toxic_id").isNotNull().alias("toxic")).repartition(TRAINING_TASKS),
                        run_folder(spark, "training-texts"))

    counts = summed(texts.mapInArrow(_text_counts, "value binary"))
    others, having = np.reshape(counts, (2, -1)) if np.ndim(counts) else np.zeros((2, 1 << HASH_BITS))
    telling = having * np.log((having + 0.5) * max(1.0, others.max()) / ((others + 0.5) * max(1.0, having.max())))
    chosen = np.argsort(-telling, kind="stable")[:SELECTED]
    chosen = chosen[(telling[chosen] > 0) & (having[chosen] >= LEAST_TEXTS)]
    number = np.full(1 << HASH_BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    shared = spark.sparkContext.broadcast(number)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in blocks(batch["text"], lower=True):
                text, feature, value = _present(block, shared.value)
                bounds = np.searchsorted(text, np.arange(block.texts + 1)).astype(np.int32)
                yield pa.record_batch({"toxic": batch["toxic"][first:first + block.texts],
                                       "feature": pa.ListArray.from_arrays(bounds, feature.astype(np.int32)),
                                       "value": pa.ListArray.from_arrays(bounds, value.astype(np.float32))})
                first += block.texts
    found = texts.mapInArrow(sparse, "toxic boolean, feature array<int>, value array<float>").toArrow().combine_chunks()
    lists = found["feature"].combine_chunks()
    rows = Examples(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(),
                    found["value"].combine_chunks().flatten().to_numpy(),
                    found["toxic"].to_numpy().astype(bool), len(chosen))
    return ToxicityModel(number, fit_weights(rows, min(1.0, known / max(1, total)), hidden_share(rows)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Probability of being toxic of every document.

    ``labels`` has doc_id and label (1: confirmed toxic; anything else counts as no label).
    Labels of fold 0, a fifth of all ids, are never used, so these rows measure the model.
    A document is confirmed if any of its labels is 1; rows that repeat an id are scored, and
    learnt from, one by one. Null texts count as empty; null ids belong to fold 0. Without a
    confirmed example every score is near 0.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    texts = texts_of(docs, id_column, text_column)
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(texts, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": model.value.score(batch["text"])})
    return texts.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
