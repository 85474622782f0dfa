"""Turns a table of documents into packed training sequences.

``STAGES`` run one after the other. Each takes the documents that the one
before kept, is written as Parquet, and is read again by the next:

1. quality rules drop documents that no text of their language and source looks like,
2. a quality classifier drops documents of bad quality,
3. one document of each group of near duplicates stays,
4. what is left is packed into sequences of tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.near_duplicates import near_duplicate_groups
from textsieve.llm.packing import pack_documents
from textsieve.llm.quality_classifier import fit_quality_model, score_quality
from textsieve.llm.quality_rules import apply_quality_rules
from textsieve.session import ensure_checkpoint_dir


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labels of all documents predicts to be good."""
    model = fit_quality_model(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is at least 0.8 similar in five-word shingles.

    Rows that repeat a kept document whole are dropped as well; only documents
    listed more than once are compared as rows, so other texts aren't shuffled.
    """
    kept = near_duplicate_groups(docs, percent=80).where("kept").groupBy(F.col("doc_id").alias("kept_id")).count().checkpoint()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"])
    once = docs.join(kept.where("count = 1"), same, "left_semi")
    repeated = docs.join(kept.where("count > 1"), same, "left_semi").distinct()
    return once.union(repeated)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of at most 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return pack_documents(docs, file.read(), capacity=2048)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder; results lie below the checkpoint folder."""
    written = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
