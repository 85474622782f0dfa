"""Text features: tokens, stop-word filtering, hashed term counts and their long form.

Buckets always come from MLlib's ``HashingTF`` (MurmurHash3 x86 32-bit of the
UTF-8 bytes, seed 42, non-negative remainder modulo the bucket count), which is
not the hash of SQL's ``hash()``. Long-form outputs read the sparse indices and
values of the hashed vector through ``unwrap_udt``, so no row is ever expanded
to all buckets and no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_BUCKETS = 10_000
PART_BYTES = 500_000


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> RegexTokenizer:
    """Split at white space, dropping empty pieces."""
    return RegexTokenizer(
        inputCol=input_col, outputCol=output_col, pattern="\\s+", gaps=True, minTokenLength=1, toLowercase=True
    )


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered_tokens") -> StopWordsRemover:
    """Remove MLlib's default English stop words, ignoring case; order and repeats stay."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def hashing_tf(input_col: str = "filtered_tokens", output_col: str = "rawFeatures", num_buckets: int = NUM_BUCKETS) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_buckets)


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` and ``filtered_tokens`` for an already cleaned text column."""
    return PipelineModel(stages=[tokenizer(text_col), stop_words_remover()]).transform(df)


def vector_entries(vector_col: str) -> Column:
    """The non-zero entries of a sparse vector as an array of ``(bucket, tf)``."""
    u = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(u["indices"].alias("bucket"), u["values"].alias("tf"))


def sparse_entries(df: DataFrame, vector_col: str, index_col: str = "bucket", value_col: str = "tf") -> DataFrame:
    """Explode a sparse vector column into ``(index, value)`` rows, keeping the other columns."""
    others = [c for c in df.columns if c != vector_col]
    u = F.unwrap_udt(F.col(vector_col))
    return df.select(*others, F.explode(F.arrays_zip(u["indices"].alias("i"), u["values"].alias("v"))).alias("_e")).select(
        *others, F.col("_e.i").cast("int").alias(index_col), F.col("_e.v").cast("double").alias(value_col)
    )


def hashed_term_counts(tokens_df: DataFrame, keep=("text",), num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Long form ``(keep..., bucket, tf)``: filtered tokens counted per hash bucket, collisions adding up."""
    hashed = hashing_tf(num_buckets=num_buckets).transform(tokens_df.select(*keep, "filtered_tokens"))
    return sparse_entries(hashed.drop("filtered_tokens"), "rawFeatures")


def in_small_parts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Deal ``texts`` over partitions of about half a MB of text, for results that repeat each text in many rows.

    A Parquet file stores repeated values once as long as all different ones take
    up to 1 MB. Past that, it would store a text again for each of its terms.
    """
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return texts.repartition(math.ceil(size / PART_BYTES) or 1, text_col)


def token_buckets(tokens: DataFrame, token_col: str = "token", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the hash bucket of each token, exactly as the model's hashing stage assigns it."""
    one = tokens.withColumn("_one", F.array(F.col(token_col)))
    hashed = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_buckets).transform(one)
    return hashed.withColumn("bucket", F.unwrap_udt(F.col("_v"))["indices"][0].cast("int")).drop("_one", "_v")


def bucket_collisions(tokens_df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Buckets holding two or more distinct filtered tokens, with the corpus rows using them."""
    distinct_tokens = tokens_df.select(F.explode("filtered_tokens").alias("token")).distinct()
    by_bucket = (
        token_buckets(distinct_tokens, num_buckets=num_buckets)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_tokens"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .where(F.col("n_tokens") >= 2)
    )
    doc_freq = (
        hashed_term_counts(tokens_df, num_buckets=num_buckets)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).cast("bigint").alias("doc_freq"))
    )
    return by_bucket.join(doc_freq, "bucket", "left").select(
        "bucket", "n_tokens", "tokens", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq")
    )


def document_frequency(tokens_df: DataFrame, group_cols=()) -> DataFrame:
    """Rows containing each filtered token at least once, per group."""
    return (
        tokens_df.select(*group_cols, F.explode(F.array_distinct("filtered_tokens")).alias("token"))
        .groupBy(*group_cols, "token")
        .agg(F.count(F.lit(1)).cast("bigint").alias("doc_freq"))
    )


def top_terms_per_class(tokens_df: DataFrame, k: int = 20, labels=(0, 1)) -> DataFrame:
    """The k tokens with the highest document frequency per label, ties by token.

    Each label is ranked with a distributed top-k (``orderBy().limit(k)``), so
    no single task holds a label's whole vocabulary.
    """
    df = document_frequency(tokens_df, ["label"])
    sizes = tokens_df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    top = None
    for label in labels:
        part = df.where(F.col("label") == label).orderBy(F.col("doc_freq").desc(), F.col("token").asc()).limit(k)
        top = part if top is None else top.unionByName(part)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy(F.col("doc_freq").desc(), F.col("token").asc()))
    )
    return ranked.join(sizes, "label").select(
        F.col("label").cast("int"),
        F.col("rank").cast("int"),
        "token",
        "doc_freq",
        (F.col("doc_freq") / F.col("rows")).alias("share"),
    )


def vocabulary_size(tokens_df: DataFrame, group_col: str = "source", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct filtered tokens and exact token totals per group and overall ('all')."""
    exploded = tokens_df.select(group_col, F.explode("filtered_tokens").alias("token"))
    rolled = exploded.rollup(group_col).agg(
        F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("tokens"),
    )
    return rolled.select(F.coalesce(F.col(group_col), F.lit("all")).alias("source"), "distinct_tokens", "tokens")
