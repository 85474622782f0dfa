"""Training and evaluation jobs for the standard spam model.

The standard model is trained on the training split of the published corpus
and saved with its cleaning stage, so any later job (batch or stream) can load
it and score raw messages exactly as the corpus was prepared.

Each training run writes its split corpus and its model to a folder of its own
and is then listed beside the earlier runs, so an interrupted run is never
loaded. The listing names the state of the source files; evaluation jobs reuse
a run only while the sources are unchanged, and never publish the corpus.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve import __version__
from textsieve.operators import metrics
from textsieve.operators.corpus import class_distribution, clean_rows, dedup_corpus
from textsieve.operators.features import hashed_term_counts, in_small_parts, tokenize
from textsieve.operators.model import (
    fit_model,
    idf_table,
    legacy_raw_model,
    load_model,
    naive_bayes_table,
    save_model,
    score,
)
from textsieve.operators.split import hash_split
from textsieve.plans import corpus as corpus_jobs
from textsieve.session import workspace
from textsieve.sources.catalog import VersionedTable
from textsieve.sources.loading import read_table, sources_state

# Messages made up to try a fresh model on difficult input: none at all, nothing but
# stop words, markup, letters that cleaning removes, and one word many times.
SAMPLE_MESSAGES = (
    None,
    "it was all of this and the other",
    "<div><a href='https://prizes.example/claim'>claim &amp; win</a></div>",
    "Увидимся завтра в 10:30",
    "free free free free free free free free",
)


@dataclass
class TrainingRun:
    corpus: DataFrame  # text, label
    split: DataFrame  # text, label, split
    model: PipelineModel
    model_path: str

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")

    def scored_test(self) -> DataFrame:
        return score(self.model, self.test, keep=["text", "label"])


def models_root(spark: SparkSession, root: str) -> str:
    return f"{workspace(spark, root)}/models"


def standard_model_path(spark: SparkSession, root: str) -> str:
    return f"{models_root(spark, root)}/standard"


def runs_table(spark: SparkSession, path: str) -> VersionedTable:
    """The training runs saved below ``path``: the current version names the newest one."""
    return VersionedTable(spark, f"{path}/runs")


def train_on(corpus_df: DataFrame, path: str, trained_from: str | None = None) -> TrainingRun:
    """Split ``corpus_df`` by text hash, fit on the training rows and save the run below ``path``.

    The split corpus is written next to the model first: training reads it as
    Parquet, and the run's evaluation keeps reading exactly the rows it was
    trained and tested on even if the source tables are republished later.
    Columns beside ``text`` and ``label`` are kept in it. ``trained_from``
    describes the state of the sources.
    """
    folder = f"{path}/run-{uuid.uuid4()}"
    split = write_split(corpus_df, folder)
    return save_run(path, folder, fit_model(split.where(F.col("split") == "train")), trained_from)


def write_split(corpus_df: DataFrame, folder: str, by: str = "text") -> DataFrame:
    """Mark each row as training or test row by a column's hash, write the rows into a run's folder, and read them back.

    Of a second text to split ``by``, only a digest is written: rows with the same one belong together.
    """
    split = hash_split(corpus_df, by)
    if by != "text":
        split = split.withColumn(by, F.unhex(F.md5(by)))
    split.write.parquet(f"{folder}/split")
    return corpus_df.sparkSession.read.parquet(f"{folder}/split")


def save_run(path: str, folder: str, model: PipelineModel, trained_from: str | None = None) -> TrainingRun:
    """Save the model fitted on a folder's split, then list the folder as the newest run below ``path``."""
    spark = SparkSession.active()
    save_model(model, f"{folder}/model")
    runs_table(spark, path).commit(spark.createDataFrame([(folder, trained_from)], "folder string, trained_from string"))
    return _run(spark, folder, model)


def _run(spark: SparkSession, folder: str, model: PipelineModel | None = None) -> TrainingRun:
    split = spark.read.parquet(f"{folder}/split")
    path = f"{folder}/model"
    return TrainingRun(corpus=split.drop("split"), split=split, model=model or load_model(path), model_path=path)


def _current_sources(spark: SparkSession, root: str) -> str:
    return f"textsieve {__version__}, {sources_state(spark, root)}"


def standard_run(spark: SparkSession, root: str) -> TrainingRun:
    """Publish the corpus as the sources are now, fit the standard model on its training split and save it."""
    sources = _current_sources(spark, root)
    return train_on(corpus_jobs.build_clean_corpus(spark, root), standard_model_path(spark, root), sources)


def evaluation_run(spark: SparkSession, root: str) -> TrainingRun:
    """The standard training on the current sources, for jobs that only report on it.

    Takes a saved run if the sources are still as they were for it. Otherwise it
    trains anew, leaving the published corpus and the deployed model alone.
    """
    sources = _current_sources(spark, root)
    evaluated = f"{models_root(spark, root)}/evaluated"
    for path in (standard_model_path(spark, root), evaluated):
        runs = runs_table(spark, path)
        saved = runs.read().first() if runs.exists() else None
        if saved and saved["trained_from"] == sources:
            return _run(spark, saved["folder"])
    return train_on(corpus_jobs.corpus(spark, root), evaluated, sources)


def saved_model_path(spark: SparkSession, root: str) -> str:
    """Folder of the saved standard model; it is trained first if it was never saved."""
    path = standard_model_path(spark, root)
    runs = runs_table(spark, path)
    if not runs.exists():
        return train_on(corpus_jobs.corpus(spark, root), path, _current_sources(spark, root)).model_path
    return f"{runs.read().first()['folder']}/model"


def standard_model(spark: SparkSession, root: str) -> PipelineModel:
    """Load the saved standard model, training it first if it was never saved."""
    return load_model(saved_model_path(spark, root))


def evaluate(run: TrainingRun, scored: DataFrame | None = None) -> DataFrame:
    """One metrics row: corpus, train and test sizes, accuracy, weighted F1, AUC by margin."""
    owned = scored is None
    if owned:
        scored = run.scored_test().persist(StorageLevel.MEMORY_AND_DISK)
    sizes = run.split.agg(
        F.count(F.lit(1)).cast("bigint").alias("corpus_rows"),
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
    )
    held = metrics.holdout_metrics(scored)
    row = sizes.first().asDict() | held.first().asDict()
    if owned:
        scored.unpersist()
    spark = run.split.sparkSession
    return spark.createDataFrame(
        [(row["corpus_rows"], row["train_rows"], row["test_rows"], row["accuracy"], row["weighted_f1"], row["auc"])],
        "corpus_rows bigint, train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, auc double",
    )


# ---- queries -------------------------------------------------------------


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: publish the corpus, split, fit, evaluate, save the model, write reports.

    Writes the class distribution, the confusion counts and the scores of a few
    sample messages next to the model, and returns the metrics row.
    """
    run = standard_run(spark, root)
    reports = f"{workspace(spark, root)}/reports"
    scored = run.scored_test().persist(StorageLevel.MEMORY_AND_DISK)
    class_distribution(run.corpus).write.mode("overwrite").parquet(f"{reports}/class_distribution")
    metrics.confusion_counts(scored).write.mode("overwrite").parquet(f"{reports}/confusion_counts")
    score_messages(spark, run.model, SAMPLE_MESSAGES).write.mode("overwrite").parquet(f"{reports}/sample_predictions")
    result = evaluate(run, scored)
    scored.unpersist()
    return result


def score_messages(spark: SparkSession, model: PipelineModel, messages) -> DataFrame:
    """Score given raw messages (null allowed); cleaning is the model's first stage."""
    frame = spark.createDataFrame([(m,) for m in messages], "text string")
    return score(model, frame, keep=["text"]).select(
        "text", "margin", "spam_probability", F.col("prediction").cast("double").alias("prediction")
    )


def score_samples(spark: SparkSession, root: str, messages=SAMPLE_MESSAGES) -> DataFrame:
    """Reload the saved model and classify new raw messages, one row per message given."""
    return score_messages(spark, standard_model(spark, root), messages)


def naive_bayes_params(spark: SparkSession, root: str) -> DataFrame:
    """Log priors and per-bucket log likelihoods of the standard model, both classes."""
    return naive_bayes_table(evaluation_run(spark, root).model)


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and IDF of every bucket, learned on the training split."""
    return idf_table(evaluation_run(spark, root).model)


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Bucket counts of every corpus text weighted by the IDF learned on the training split."""
    run = evaluation_run(spark, root)
    counts = hashed_term_counts(tokenize(in_small_parts(run.split)), keep=("text", "split"))
    idf = F.broadcast(idf_table(run.model).select("bucket", "idf"))  # one row per bucket: fixed size
    return counts.join(idf, "bucket").select(
        "text", "split", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Margin, spam probability and predicted class of every test-split corpus row."""
    return evaluation_run(spark, root).scored_test()


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out rows per observed (label, prediction) pair, ordered by label then prediction."""
    return metrics.confusion_counts(score_batch(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Two-by-two hold-out confusion matrix, empty cells as zero."""
    return metrics.confusion_matrix(score_batch(spark, root))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, weighted F1 and exact ROC AUC (by margin) of the standard model on the hold-out."""
    return metrics.holdout_metrics(score_batch(spark, root))


def precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the hold-out."""
    return metrics.precision_recall(score_batch(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """One hold-out ROC point per distinct margin threshold, for choosing an operating point."""
    return metrics.roc_curve(score_batch(spark, root))


def _raw_score_auc(predictions: DataFrame) -> float | None:
    """AUC ranking rows by the raw class-1 score with MLlib's default evaluator (1,000 bins); null if a class is absent."""
    labels = predictions.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    if not (labels["p"] and labels["n"]):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(predictions)


def auc_by_raw_score(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the standard model ranking test rows by the raw class-1 score, as MLlib's evaluator does by default."""
    run = evaluation_run(spark, root)
    predictions = run.model.transform(run.test).select("label", "rawPrediction").persist(StorageLevel.MEMORY_AND_DISK)
    rows = [(predictions.count(), _raw_score_auc(predictions))]
    predictions.unpersist()
    return spark.createDataFrame(rows, "test_rows bigint, auc_raw double")


def train_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The training job with its legacy choices, to compare its figures with ``train_and_evaluate``.

    Legacy cleaning order, tokens split at single white-space characters, a seeded
    random split and an AUC by raw score. Neither the published corpus nor the
    standard model changes; the split corpus stays in a folder of its own.
    """
    rows = clean_rows(corpus_jobs.raw_rows(spark, root), keep_edge_space=True)
    folder = f"{models_root(spark, root)}/legacy/run-{uuid.uuid4()}"
    # Written once, since random numbers would differ between two readings of the sources.
    dedup_corpus(rows).withColumn("is_test", F.rand(42) >= 0.8).write.parquet(folder)
    split = spark.read.parquet(folder)
    model = fit_model(split.where("NOT is_test"), raw_tokens=True)
    predictions = (
        model.transform(split.where("is_test"))
        .select("label", "rawPrediction", F.col("prediction").cast("int").alias("prediction"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cells = metrics.confusion_cells(predictions)
    counts, quality = cells.first(), metrics.accuracy_and_f1(cells).first()
    sizes = (split.count(), split.where("NOT is_test").count(), counts["n"])
    figures = (counts["tp"], counts["fp"], counts["tn"], counts["fn"], quality["accuracy"], quality["weighted_f1"])
    result = spark.createDataFrame(
        [(*sizes, *figures, _raw_score_auc(predictions))],
        "corpus_rows bigint, train_rows bigint, test_rows bigint, true_spam bigint, false_spam bigint, "
        "true_ham bigint, false_ham bigint, accuracy double, weighted_f1 double, auc double",
    )
    predictions.unpersist()
    return result


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted model (overwriting), load it back and score the test split with the copy."""
    run = evaluation_run(spark, root)
    path = f"{models_root(spark, root)}/round_trip"
    save_model(run.model, path)
    reloaded = load_model(path)
    return score(reloaded, run.test, keep=["text", "label"])


def score_raw_text_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Score every inbound row on its raw body with no cleaning (legacy scoring of new text).

    Punctuation and line breaks stay in the tokens, so 'now!' and 'now' hash differently.
    """
    model = legacy_raw_model(evaluation_run(spark, root).model, "body")
    inbound = read_table(spark, root, "inbound_messages").select("message_id", "body")
    return score(model, inbound, keep=["message_id"]).select("message_id", "margin", "prediction")
