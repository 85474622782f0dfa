"""Reproducible train/test splits.

The default split hashes each cleaned text: the first 8 hex digits of
``md5('<seed>:' || text)`` read as an unsigned integer, modulo 100; values
below the training percentage go to 'train'. A row's split never depends on
other rows, partitioning or order, and adding rows never moves existing ones.
``random_split`` keeps Spark's seeded ``randomSplit``, whose result changes
with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(text: Column, seed: int = 42, modulus: int = 100) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulus).cast("int")


def split_label(text: Column, seed: int = 42, train_percent: int = 80) -> Column:
    return F.when(hash_bucket(text, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def hash_split(df: DataFrame, text_col: str = "text", seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Add ``split`` ('train' or 'test') from the seeded hash of the text."""
    return df.withColumn("split", split_label(F.col(text_col), seed, train_percent))


def train_test(df: DataFrame, text_col: str = "text", seed: int = 42, train_percent: int = 80):
    marked = hash_split(df, text_col, seed, train_percent)
    return (
        marked.where(F.col("split") == "train").drop("split"),
        marked.where(F.col("split") == "test").drop("split"),
    )


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Spark's seeded ``randomSplit`` with the parts marked 'train' and 'test'."""
    train, test = df.randomSplit(list(weights), seed=seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
