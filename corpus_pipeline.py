"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored as Parquet
and read again as the next one's documents. All stages but the last keep the columns of the
documents. ``data_dir`` also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import bpe, decontamination, exact_dedup, quality, simhash
from fareflow.session import run_folder, write_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.drop_low_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def exact_unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def nearly_unique(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a text of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (doc_id, ids)."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    return bpe.encode(docs, bpe.corpus_coder(docs, tokenizer))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", exact_unique),
    ("near duplicates", nearly_unique),
    ("benchmark texts", free_of_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
