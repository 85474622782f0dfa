"""Planted wrong labels are found, and delivered spam equals a comparison of all pairs."""

import random

import numpy as np
from pyspark.ml.linalg import SparseVector

from tests.conftest import data_dir
from textsieve.plans import  training, tuning
from textsieve.session import list_children


def test_logistic_model_is_at_the_minimum(spark):
    root = data_dir("sf0.001")
    found = {r["model"]: r for r in tuning.train_logistic_model(spark, root).collect()}
    assert set(found) == {"logistic", "naive_bayes"}
    saved = f"{training.models_root(spark, root)}/logistic"
    model = training.load_model(f"{saved}/{list_children(spark, saved)[-1]}/model")
    rows = model.transform(training.evaluation_run(spark, root).train).select("features", "label").collect()
    weights, bias = model.stages[-1].coefficients.toArray(), model.stages[-1].intercept
    slope, total = 0.01 * weights, 0.0
    for row in rows:
        x: SparseVector = row["features"]
        off = 1 / (1 + np.exp(-(weights[x.indices] @ x.values + bias))) - row["label"]
        slope[x.indices] += off * x.values / len(rows)
        total += off / len(rows)
    assert max(np.abs(slope).max(), abs(total)) < 1e-6
