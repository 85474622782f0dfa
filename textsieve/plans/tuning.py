"""Other ways to train the spam model: tuned settings, a test without near copies, and a logistic model."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import metrics
from textsieve.operators.model import fit_model, save_model
from textsieve.operators.near_copies import closest_sets, near_copy_leaders, word_sets
from textsieve.operators.split import hash_bucket
from textsieve.operators.tuning import cross_validate
from textsieve.plans import corpus as corpus_jobs
from textsieve.plans.training import evaluate, evaluation_run, models_root, save_run, write_split

BUCKETS = (1_000, 10_000, 100_000)
SMOOTHINGS = (0.1, 1.0, 10.0)
FOLD_PERCENT = 16  # five folds of the 80 percent that are training rows


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated quality of each hash width and smoothing, and the best setting's quality on the test rows.

    The setting with the highest weighted F1 is chosen, of equal ones that with
    fewer buckets, then with more smoothing. It is fitted again on all training
    rows and saved beside the standard model, which stays as it is.
    """
    path = f"{models_root(spark, root)}/tuned"
    folder = f"{path}/run-{uuid.uuid4()}"
    split = write_split(corpus_jobs.corpus(spark, root), folder)
    train = split.where(F.col("split") == "train")
    folds = train.select(
        F.unhex(F.md5("text")).alias("row"), "text", "label", F.floor(hash_bucket(F.col("text")) / FOLD_PERCENT).cast("int").alias("fold")
    )
    results = cross_validate(folds, BUCKETS, SMOOTHINGS).collect()
    best = max(results, key=lambda r: (r["weighted_f1"], -r["buckets"], r["smoothing"]))
    run = save_run(path, folder, fit_model(train, num_buckets=best["buckets"], smoothing=best["smoothing"]))
    tested = metrics.accuracy_and_f1(metrics.confusion_cells(run.scored_test())).first()["weighted_f1"]
    return spark.createDataFrame(
        [(r["buckets"], r["smoothing"], r["weighted_f1"], r is best, tested if r is best else None) for r in results],
        "buckets int, smoothing double, cv_weighted_f1 double, chosen boolean, test_weighted_f1 double",
    )


def train_without_leaks(spark: SparkSession, root: str, similarity: float = 0.7) -> DataFrame:
    """Quality of the spam model if near copies of a text are never split between training and test rows.

    Messages made from one template differ in a name or a code, so a split by
    text puts some into training and others into the test, which then looks too
    good. One row for each split: ``plain`` is the standard one, and ``grouped``
    puts all near copies where the first of them belongs. ``leaked_rows`` counts
    the test rows with a near copy among the training rows. The grouped split is
    saved with its model.
    """
    plain = evaluation_run(spark, root)
    path = f"{models_root(spark, root)}/without_leaks"
    folder = f"{path}/run-{uuid.uuid4()}"
    split = write_split(near_copy_leaders(plain.corpus, similarity), folder, by="leader")
    grouped = save_run(path, folder, fit_model(split.where(F.col("split") == "train")))
    rows = []
    for name, run in (("plain", plain), ("grouped", grouped)):
        test = word_sets(run.test)
        train = word_sets(run.train).withColumn("id", F.lit(0)).withColumn("members", F.lit(1))
        rows.append((name, evaluate(run).first(), test.join(closest_sets(test, train, similarity), "set").count()))
    return spark.createDataFrame(
        [(name, r["train_rows"], r["test_rows"], leaked, r["accuracy"], r["weighted_f1"], r["auc"]) for name, r, leaked in rows],
        "split string, train_rows bigint, test_rows bigint, leaked_rows bigint, accuracy double, weighted_f1 double, auc double",
    )


def train_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """A logistic spam model on the standard features beside the standard model, both measured on the test rows.

    Naive Bayes treats words as independent, so its probabilities crowd near 0
    and 1; ``log_loss`` shows what that costs. The logistic model is saved with
    its cleaning stages, apart from the standard one.
    """
    run = evaluation_run(spark, root)
    features = PipelineModel(stages=run.model.stages[:-1])
    train = features.transform(run.train).select(F.col("label").cast("double").alias("label"), "features").persist()
    # MLlib halves the penalty: 0.005 times the sum of squared weights.
    fitted = LogisticRegression(regParam=0.01, standardization=False, tol=1e-12, maxIter=1_000).fit(train)
    train.unpersist()
    logistic = PipelineModel(stages=[*features.stages, fitted])
    save_model(logistic, f"{models_root(spark, root)}/logistic/run-{uuid.uuid4()}/model")
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    scores = {
        "logistic": logistic.transform(run.test).select("label", margin).withColumn("prediction", (F.col("margin") > 0).cast("int")),
        "naive_bayes": run.scored_test(),
    }
    rows = []
    for name, scored in scores.items():
        found = metrics.holdout_metrics(scored).first()
        rows.append((name, found["accuracy"], found["weighted_f1"], found["auc"], scored.agg(metrics.log_loss()).first()[0]))
    return spark.createDataFrame(rows, "model string, accuracy double, weighted_f1 double, auc double, log_loss double")
