"""Jobs store and shuffle little beside their input, whatever the number of terms or models."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.operators import tuning
from textsieve.operators.features import hashed_term_counts, in_small_parts, tokenize
from textsieve.plans import explanations


def made_up_texts(count, words=60):
    dice = random.Random(count)
    return [" ".join(f"word{dice.randrange(3000)}" for _ in range(words)) for _ in range(count)]


def test_files_hold_each_text_once(spark, tmp_path):
    texts = made_up_texts(6000)
    table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    hashed_term_counts(tokenize(in_small_parts(table))).write.parquet(str(tmp_path / "terms"))
    size = sum(os.path.getsize(tmp_path / "terms" / f) for f in os.listdir(tmp_path / "terms"))
    assert size < 2 * sum(map(len, texts))
    assert spark.read.parquet(str(tmp_path / "terms")).agg(F.sum("tf")).first()[0] == 60 * len(texts)


def test_explanations_are_ranked_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(explanations, "MESSAGES_PER_TASK", 10)
    found = explanations.explain_predictions(spark, data_dir("sf0.001"))
    deliveries = spark.read.parquet(f"{data_dir('sf0.001')}/inbound_messages.parquet").count()
    assert found.rdd.getNumPartitions() >= deliveries / 10


@pytest.mark.parametrize("per_task", [(100, 50_000), (7, 90)])
def test_many_models_store_no_row_for_each_text(spark, monkeypatch, per_task):
    monkeypatch.setattr(tuning, "MODELS_PER_TASK", per_task[0])
    monkeypatch.setattr(tuning, "TEXTS_PER_TASK", per_task[1])
    tests = spark.createDataFrame([(t, i % 2) for i, t in enumerate(["", *made_up_texts(300, 20)])], "text string, label int")
    weight = np.random.default_rng(3).normal(size=(30, 51))  # the last bucket stands for the prior
    rows = [(m - 1, b if b < 50 else tuning.ROW_BUCKET, float(weight[m, b])) for m in range(30) for b in range(51)]
    found = tuning.measure_models(tests, spark.createDataFrame(rows, "fold int, bucket int, weight double"), 50).collect()
    terms = tuning.bucket_entries(tests.selectExpr("text AS row", "text", "label", "0 AS fold"), [50]).collect()
    margins = {}
    for r in terms:
        own = margins.setdefault((r["row"], r["label"]), np.zeros(30))
        own += r["tf"] * weight[:, r["bucket"]]
    right = np.mean([(m > 0) == bool(label) for (_, label), m in margins.items()], axis=0)
    loss = np.mean([np.log1p(np.exp(-m if label else m)) for (_, label), m in margins.items()], axis=0)
    assert {r["fold"]: (r["accuracy"], r["log_loss"]) for r in found} == {
        m - 1: (pytest.approx(right[m]), pytest.approx(loss[m])) for m in range(30)
    }
