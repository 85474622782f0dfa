"""The TF-IDF + multinomial Naive Bayes spam model, built from MLlib stages.

The saved pipeline starts with a cleaning stage (``SQLTransformer``), so new
messages are cleaned exactly as the corpus was before they are tokenised,
stop-word filtered, hashed into 10,000 buckets, IDF-weighted and scored.
Model size stays 2 x 10,000 log likelihoods whatever the corpus size.

Scores: ``raw_k = log_prior_k + sum_j x_j * log_likelihood_kj``;
``margin = raw_1 - raw_0``; ``spam_probability = 1 / (1 + exp(-margin))``;
the prediction is 1 when the margin is positive.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions import clean_text_sql
from textsieve.operators.features import NUM_BUCKETS, hashing_tf, stop_words_remover, tokenizer

CLEAN_COLUMN = "clean_text"


def cleaning_stage(text_col: str = "text") -> SQLTransformer:
    """Null-safe default cleaning of ``text_col`` into ``clean_text``; null becomes ''."""
    expr = clean_text_sql(f"coalesce(`{text_col}`, '')")
    return SQLTransformer(statement=f"SELECT *, {expr} AS {CLEAN_COLUMN} FROM __THIS__")


def feature_stages(text_col: str = "text", num_buckets: int = NUM_BUCKETS):
    return [
        cleaning_stage(text_col),
        tokenizer(CLEAN_COLUMN, "tokens"),
        stop_words_remover("tokens", "filtered_tokens"),
        hashing_tf("filtered_tokens", "rawFeatures", num_buckets),
    ]


def class_counts(train: DataFrame, label_col: str = "label") -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in train.groupBy(label_col).count().collect() if r[0] is not None}


def fit_model(
    train: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    num_buckets: int = NUM_BUCKETS,
    smoothing: float = 1.0,
    require_both_classes: bool = True,
    raw_tokens: bool = False,
) -> PipelineModel:
    """Fit cleaning, tokenising, hashing, IDF and Naive Bayes on the training rows.

    The hashed term frequencies are persisted once and feed both estimators, so
    the training text is tokenised a single time. Fails when the training rows
    lack a class. With ``raw_tokens`` the texts are not cleaned, only lower-cased
    and split at each white-space character.
    """
    if require_both_classes:
        counts = class_counts(train, label_col)
        missing = [k for k in (0, 1) if counts.get(k, 0) == 0]
        if missing:
            raise ValueError(f"training rows lack class(es) {missing}; both spam and ham are required")
    stages = feature_stages(text_col, num_buckets)
    if raw_tokens:
        stages = [Tokenizer(inputCol=text_col, outputCol="tokens")] + stages[2:]
    hashed = (
        PipelineModel(stages=stages)
        .transform(train)
        .select(F.col(label_col).cast("double").alias("label"), "rawFeatures")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        idf_model = IDF(inputCol="rawFeatures", outputCol="features").fit(hashed)
        nb_model = NaiveBayes(
            featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"
        ).fit(idf_model.transform(hashed))
    finally:
        hashed.unpersist()
    return PipelineModel(stages=stages + [idf_model, nb_model])


def score(model: PipelineModel, df: DataFrame, keep=None) -> DataFrame:
    """Add ``margin``, ``spam_probability`` and ``prediction`` (int) to every row of ``df``.

    Scoring is narrow: no shuffle, and no row depends on another.
    """
    keep = list(df.columns) if keep is None else list(keep)
    scored = model.transform(df)
    raw = vector_to_array(F.col("rawPrediction"))
    margin = raw[1] - raw[0]
    return scored.select(
        *keep,
        margin.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("spam_probability"),
        (margin > 0).cast("int").alias("prediction"),
    )


def legacy_raw_model(model: PipelineModel, text_col: str = "text") -> PipelineModel:
    """The fitted model applied to raw text: lower-cased, split at each white-space
    character (empty pieces kept except trailing ones), no cleaning."""
    fitted = model.stages
    return PipelineModel(stages=[Tokenizer(inputCol=text_col, outputCol="tokens")] + list(fitted[2:]))


def idf_stage(model: PipelineModel):
    return model.stages[-2]


def naive_bayes_stage(model: PipelineModel):
    return model.stages[-1]


def idf_table(model: PipelineModel) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket; unseen buckets have idf ln(N + 1)."""
    from pyspark.sql import SparkSession

    stage = idf_stage(model)
    idf = stage.idf.toArray()
    doc_freq = stage.docFreq
    spark = SparkSession.getActiveSession()
    rows = [(int(j), int(doc_freq[j]), float(idf[j])) for j in range(len(idf))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def naive_bayes_table(model: PipelineModel) -> DataFrame:
    """``(label, bucket, log_prior, log_likelihood)`` for both classes and every bucket."""
    from pyspark.sql import SparkSession

    stage = naive_bayes_stage(model)
    pi = stage.pi.toArray()
    theta = stage.theta.toArray()
    spark = SparkSession.getActiveSession()
    rows = [(int(k), int(j), float(pi[k]), float(theta[k][j])) for k in range(theta.shape[0]) for j in range(theta.shape[1])]
    return spark.createDataFrame(rows, "label int, bucket int, log_prior double, log_likelihood double")


def save_model(model: PipelineModel, path: str) -> None:
    """Write the model, replacing an earlier copy at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def prediction_preview(scored: DataFrame, text_col: str = "text", rows: int = 20, width: int = 50, order_by=None) -> DataFrame:
    """Up to ``rows`` scored rows with the text cut to ``width`` characters, for a quick look.

    With ``order_by`` the rows are the first ones in that order (a distributed top-k).
    """
    ordered = scored.orderBy(*order_by) if order_by else scored
    return ordered.limit(rows).select(F.substring(F.col(text_col), 1, width).alias(text_col), "prediction")
