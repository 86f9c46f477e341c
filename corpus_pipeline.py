"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage reads what its predecessor kept, as a written table, so a stage can
be inspected, repeated or resumed without running the earlier ones again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import byte_pairs, decontamination, line_dedup, near_duplicates, quality
from tallyspark.llm.staging import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without a line go."""
    kept = line_dedup.remove_repeated_lines(docs)
    left = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return kept.where(left).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    tokens = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
