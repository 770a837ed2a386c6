"""Text quality: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over statistics of a document's
bytes and words. Ridge scores then follow from normal equations, which are sums over rows:
each partition adds up its own, for each fold, so leaving a fold out is a subtraction.
Scores of left-out folds are calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import fold, summed, texts_of, without
from fareflow.llm.words import blocks, word_hashes
from fareflow.session import cut_lineage

#: Random Fourier features, width of the kernel in standard deviations, ridge penalty per row.
FEATURES, KERNEL_WIDTH, PENALTY = 300, 4.0, 1e-3
FOLDS = 5
#: Most tasks that each send a set of normal equations.
EQUATION_TASKS = 256
#: Steps of the score scale on which calibration counts labels.
CALIBRATION_STEPS = 2000
#: Scores below this are rejected.
THRESHOLD = 0.3

#: Bytes whose shares of a text are statistics.
BYTE_CLASSES = (range(65, 91), range(97, 123), range(48, 58), b".,;:'\"-()", b"!?", b"#$%&*@^~+=", b"|<>{}[]\\/_",
                b"\n", b" ", range(128, 256))
STATISTICS = len(BYTE_CLASSES) + 6


def statistics(column: pa.Array) -> np.ndarray:
    """A row of STATISTICS numbers for each text (binary); zeros for one without words."""
    kind = np.full(256, len(BYTE_CLASSES))
    for i, members in enumerate(BYTE_CLASSES):
        kind[list(members)] = i
    rows = [np.zeros((0, STATISTICS))]
    for block in blocks(column):
        out = np.zeros((block.texts, STATISTICS))
        size, words = np.diff(block.bounds), np.diff(block.of_text)
        kinds = kind.astype(np.uint8)[block.data[:-8]]
        for i in range(len(BYTE_CLASSES)):
            total = np.concatenate([[0], np.cumsum(kinds == i, dtype=np.int32)])
            out[:, i] = np.diff(total[block.bounds]) / np.maximum(size, 1)
        of_word, hashes = block.text_of_word(), word_hashes(block)
        mean = np.bincount(of_word, block.lengths, block.texts) / np.maximum(words, 1)
        spread = np.bincount(of_word, (block.lengths - mean[of_word]) ** 2, block.texts) / np.maximum(words, 1)
        keys = np.sort(of_word.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
        distinct = np.bincount((keys[np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0] >> np.uint64(44)).astype(int),
                               minlength=block.texts)
        again = of_word[1:][(hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])]
        out[:, -6:] = np.stack([
            np.log1p(size), np.log1p(words), mean, np.sqrt(spread),
            np.log1p(distinct) / np.log1p(np.maximum(words, 1)),
            np.bincount(again, minlength=block.texts) / np.maximum(words, 1)], 1)
        rows.append(out)
    return np.concatenate(rows)


@dataclass
class Kernel:
    """Random Fourier features of statistics brought to mean 0 and deviation 1."""

    mean: np.ndarray
    deviation: np.ndarray

    def __post_init__(self):
        random = np.random.default_rng(7)
        self.waves = random.normal(size=(STATISTICS, FEATURES)) / KERNEL_WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def features(self, rows: np.ndarray) -> np.ndarray:
        near = np.clip((rows - self.mean) / self.deviation, -8, 8)
        waves = np.cos(near @ self.waves + self.phases) * np.sqrt(2 / FEATURES)
        return np.concatenate([waves, np.ones((len(rows), 1))], 1)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _equations(kernel: Kernel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normal equations of a partition's rows, one set for each fold."""
    total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for batch in batches:
        features, label = kernel.features(_rows(batch["stats"])), batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for i in np.unique(folds):
            part = features[folds == i]
            total[i] += part.T @ np.column_stack([part, label[folds == i]])
    yield pa.record_batch({"value": pa.array([total.tobytes()], pa.binary())})


def solved(equations: np.ndarray) -> np.ndarray:
    """Ridge weights; without any row all weights are zero."""
    gram, right = equations[:, :-1], equations[:, -1]
    rows = max(1.0, gram[-1, -1])  # the last feature is always 1
    return np.linalg.solve(gram + PENALTY * rows * np.eye(len(gram)), right)


def isotonic(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step function nearest to the labels, by pooling neighbours that fall.

    Returns the middle of each step and its height.
    """
    pools: list[list[float]] = []
    for value, label, weight in zip(values, labels, weights):
        pools.append([value * weight, label * weight, weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    out = np.array(pools or [[0.5, 0.5, 1.0]])
    return out[:, 0] / out[:, 2], out[:, 1] / out[:, 2]


@dataclass
class QualityModel:
    kernel: Kernel
    weights: np.ndarray
    steps: np.ndarray
    heights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1, between the steps in proportion."""
        return np.interp(self.kernel.features(rows) @ self.weights, self.steps, self.heights)


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics (``stats``) and fold of every document, stored in the shared folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch["text"])
            bounds = np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32)
            yield pa.record_batch({"doc_id": batch["doc_id"], "stats": pa.ListArray.from_arrays(bounds, rows.ravel())})
    texts = texts_of(docs, id_column, text_column).mapInArrow(run, "doc_id long, stats array<double>")
    return cut_lineage(texts.withColumn("fold", fold("doc_id", FOLDS)))


def train_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents with a label (doc_id, label 0 or 1) outside fold 0."""
    spark = stats.sparkSession
    labels = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).where("label IS NOT NULL")
    rows = cut_lineage(stats.where("fold <> 0").join(labels, "doc_id"))
    one = rows.agg(*(f(F.col("stats")[i]).alias(f"{n}{i}") for i in range(STATISTICS)
                     for n, f in (("mean", F.avg), ("deviation", F.stddev_pop)))).first()
    of = lambda name: np.array([one[f"{name}{i}"] or 0.0 for i in range(STATISTICS)])
    kernel = Kernel(of("mean"), np.maximum(of("deviation"), 1e-6))
    shared = spark.sparkContext.broadcast(kernel)
    sums = summed(rows.coalesce(EQUATION_TASKS).mapInArrow(lambda batches: _equations(shared.value, batches), "value binary"))
    sums = np.reshape(sums, (FOLDS, FEATURES + 1, FEATURES + 2)) if np.ndim(sums) else np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    left_out = np.stack([solved(sums.sum(0) - sums[i]) for i in range(FOLDS)])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (shared.value.features(_rows(batch["stats"])) * left_out[batch["fold"].to_numpy()]).sum(1)
            yield pa.record_batch({"step": np.rint(np.clip(raw, -1, 2) * CALIBRATION_STEPS).astype(np.int64),
                                   "label": batch["label"]})
    counted = (rows.mapInArrow(steps, "step long, label double").groupBy("step")
               .agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("step").toPandas())
    return QualityModel(kernel, solved(sums.sum(0)),
                        *isotonic(counted["step"].to_numpy() / CALIBRATION_STEPS, counted["label"].to_numpy(),
                                  counted["n"].to_numpy()))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every document between 0 and 1.

    ``labels`` has doc_id and label (1: good). Labels of fold 0, a fifth of all ids, are never
    used, so these rows measure the model. Null texts count as empty and are scored like any
    other; null ids belong to fold 0. Without labels every score is 0.5.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    stats = document_statistics(docs, id_column, text_column)
    model = docs.sparkSession.sparkContext.broadcast(train_quality(stats, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "fold": batch["fold"],
                                   "score": model.value.score(_rows(batch["stats"]))})
    return stats.mapInArrow(run, "doc_id long, fold int, score double").select(
        "doc_id", (F.col("fold") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality model accepts; those without an id stay."""
    return without(docs, quality_scores(docs, labels).where("predicted = 0").select("doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
