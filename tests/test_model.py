"""The TF-IDF Naive Bayes model and the evaluation metrics on small hand-made data."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from textsieve.operators import metrics
from textsieve.operators.features import hashed_term_counts, token_buckets, tokenize
from textsieve.operators.model import fit_model, idf_table, legacy_raw_model, load_model, naive_bayes_table, save_model, score
from textsieve.operators.split import hash_split

TRAIN = [
    ("winner claim cash prize", 1),
    ("claim free prize prize", 1),
    ("meeting agenda tomorrow", 0),
    ("project meeting notes", 0),
    ("lunch tomorrow", 0),
]

# text, margin, P(spam), prediction
EXPECTED = [
    ("claim prize", 1.094849, 0.749294, 1),
    ("CLAIM the prize!!", 1.094849, 0.749294, 1),
    ("meeting tomorrow", -1.493344, 0.183420, 0),
    ("the and of", -0.287682, 0.428571, 0),
    (None, -0.287682, 0.428571, 0),
    ("zebra", -0.287609, 0.428589, 0),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark.createDataFrame(TRAIN, "text string, label int"))


def test_buckets_match_the_hashing_stage(spark):
    words = ["winner", "claim", "cash", "prize", "free", "meeting", "agenda", "tomorrow", "project", "notes", "lunch", "zebra"]
    expected = [4620, 8937, 6863, 2213, 1073, 20, 3291, 8025, 2230, 568, 6801, 2233]
    df = token_buckets(spark.createDataFrame([(w,) for w in words], "token string"))
    assert {r["token"]: r["bucket"] for r in df.collect()} == dict(zip(words, expected))


def test_idf_and_priors(spark, model):
    idf = {r["bucket"]: r["idf"] for r in idf_table(model).collect()}
    assert idf[8937] == pytest.approx(math.log(2))  # claim: 2 of 5 rows
    assert idf[4620] == pytest.approx(math.log(3))  # winner: 1 of 5 rows
    assert idf[0] == pytest.approx(math.log(6))  # unseen bucket
    nb = naive_bayes_table(model)
    assert nb.count() == 20_000
    priors = {r["label"]: r["log_prior"] for r in nb.select("label", "log_prior").distinct().collect()}
    assert priors[0] == pytest.approx(math.log(4 / 7)) and priors[1] == pytest.approx(math.log(3 / 7))


def test_known_scores(spark, model):
    frame = spark.createDataFrame([(t,) for t, *_ in EXPECTED], "text string")
    got = score(model, frame, keep=["text"]).collect()
    assert len(got) == len(EXPECTED)
    for row, (text, margin, prob, pred) in zip(got, EXPECTED):
        assert row["text"] == text
        assert row["margin"] == pytest.approx(margin, abs=1e-6)
        assert row["spam_probability"] == pytest.approx(prob, abs=1e-6)
        assert row["prediction"] == pred


def test_long_form_naive_bayes_agrees_with_the_model(spark, model):
    """Margins rebuilt from the long-form parameters equal the pipeline's margins."""
    texts = spark.createDataFrame([("claim prize prize winner",), ("meeting notes lunch zebra",)], "text string")
    idf = idf_table(model)
    nb = naive_bayes_table(model)
    counts = hashed_term_counts(tokenize(texts))
    theta = nb.groupBy("bucket").pivot("label", [0, 1]).agg(F.first("log_likelihood"))
    prior = {r["label"]: r["log_prior"] for r in nb.select("label", "log_prior").distinct().collect()}
    margins = (
        counts.join(idf, "bucket")
        .join(theta, "bucket")
        .groupBy("text")
        .agg(F.sum(F.col("tf") * F.col("idf") * (F.col("1") - F.col("0"))).alias("m"))
        .collect()
    )
    scored = {r["text"]: r["margin"] for r in score(model, texts, keep=["text"]).collect()}
    for r in margins:
        assert r["m"] + prior[1] - prior[0] == pytest.approx(scored[r["text"]], abs=1e-9)


def test_save_and_reload_scores_identically(spark, model, tmp_path):
    path = str(tmp_path / "model")
    save_model(model, path)
    save_model(model, path)
    again = load_model(path)
    frame = spark.createDataFrame([(t,) for t, *_ in EXPECTED], "text string")
    assert score(model, frame).collect() == score(again, frame).collect()


def test_one_class_training_fails(spark):
    with pytest.raises(ValueError):
        fit_model(spark.createDataFrame([("only spam here", 1)], "text string, label int"))


def test_raw_scoring_keeps_punctuation_tokens(spark, model):
    raw = legacy_raw_model(model, "text")
    frame = spark.createDataFrame([("claim prize",), ("claim! prize",)], "text string")
    m = [r["margin"] for r in score(raw, frame, keep=["text"]).collect()]
    assert m[0] == pytest.approx(1.094849, abs=1e-6) and m[0] != pytest.approx(m[1])


# Metrics example: label 1 scores and label 0 scores, with ties across classes.
POS = [0.9, 0.8, 0.4, 0.1]
NEG = [0.8, 0.3, 0.3, 0.2, 0.1, 0.05]


@pytest.fixture(scope="module")
def scored(spark):
    data = [(1, s) for s in POS] + [(0, s) for s in NEG]
    return spark.createDataFrame(data, "label int, margin double").withColumn(
        "prediction", (F.col("margin") > 0.5).cast("int")
    )


def test_metric_example(spark, scored):
    row = metrics.holdout_metrics(scored).first()
    assert row["test_rows"] == 10
    assert row["accuracy"] == pytest.approx(0.7)
    assert row["weighted_f1"] == pytest.approx(0.690110, abs=1e-6)
    assert row["auc"] == pytest.approx(0.75)
    pr = {r["label"]: r for r in metrics.precision_recall(scored).collect()}
    assert pr[1]["precision"] == pytest.approx(2 / 3) and pr[1]["recall"] == pytest.approx(0.5)
    assert pr[1]["f1"] == pytest.approx(0.571429, abs=1e-6) and pr[1]["support"] == 4
    cm = {r["label"]: (r["predicted_0"], r["predicted_1"]) for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {0: (5, 1), 1: (2, 2)}


def test_metrics_equal_the_mllib_evaluators(spark, scored):
    frame = scored.select(F.col("label").cast("double"), F.col("prediction").cast("double"), "margin")
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(frame)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(frame)
    area = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0).evaluate(frame)
    row = metrics.holdout_metrics(scored).first()
    assert (row["accuracy"], row["weighted_f1"], row["auc"]) == pytest.approx((acc, f1, area))


def test_hash_split_is_row_independent(spark):
    texts = spark.createDataFrame([(f"text number {i}",) for i in range(500)], "text string")
    a = {r["text"]: r["split"] for r in hash_split(texts).collect()}
    b = {r["text"]: r["split"] for r in hash_split(texts.repartition(7).limit(250)).collect()}
    assert all(a[t] == s for t, s in b.items())
    share = sum(s == "train" for s in a.values()) / len(a)
    assert 0.7 < share < 0.9
