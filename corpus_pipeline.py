"""Turns raw documents into token ids for training: stages that each read what the one before has kept.

Every stage but the last returns the columns of ``documents``. Its result is written as Parquet and read again, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontaminate, exact_dedup, ngram_join, toxicity
from blotter.llm.common import read_table
from blotter.llm.reports import rank_file
from blotter.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score, learned from ``labels``, does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``ids``, the token ids of each text, their number ``n_tokens``, and the text decoded from them.

    These columns replace any of the same names.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    rows = bpe.encode_documents(docs, bpe.read_ranks(spark, rank_file()), decoded="decoded")
    return rows.select(*kept, "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, on ``documents``."""
    folder, docs = run_folder(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
