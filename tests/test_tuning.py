"""Cross-validation from counts equals fitting every fold's model on its own."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.operators import metrics
from textsieve.operators.model import fit_model, score
from textsieve.operators.tuning import cross_validate
from textsieve.plans import training, tuning


def test_counts_give_the_same_predictions_as_refits(spark):
    # Made-up messages: some words lean to spam, some rows have no usable word, one word occurs in one fold only.
    dice = random.Random(1)
    words = [f"word{i}" for i in range(40)]
    rows = []
    for i in range(150):
        label = int(dice.random() < 0.4)
        text = " ".join(dice.choice(words[: 30 if label else 40][label * 5 :]) for _ in range(dice.randrange(1, 12)))
        rows.append((i, "the and" if i % 40 == 0 else text + " rare" * (i % 3 == 0 and i < 9), label, i % 2))
    table = spark.createDataFrame(rows, "row int, text string, label int, fold int")
    found = {(r["buckets"], r["smoothing"]): r for r in cross_validate(table, [16, 64], [0.1, 2.0]).collect()}
    assert len(found) == 4
    for (buckets, smoothing), got in found.items():
        parts = None
        for fold in range(2):
            model = fit_model(table.where(F.col("fold") != fold), num_buckets=buckets, smoothing=smoothing)
            part = score(model, table.where(F.col("fold") == fold), keep=["label"])
            parts = part if parts is None else parts.union(part)
        want = metrics.accuracy_and_f1(metrics.confusion_cells(parts)).first()
        assert got["test_rows"] == want["test_rows"] == 150
        assert got["accuracy"] == pytest.approx(want["accuracy"])
        assert got["weighted_f1"] == pytest.approx(want["weighted_f1"])


def test_best_setting_is_refitted_and_saved_apart(spark):
    root = data_dir("sf0.001")
    rows = tuning.tune_model(spark, root).collect()
    assert {(r["buckets"], r["smoothing"]) for r in rows} == {(b, s) for b in (1000, 10000, 100000) for s in (0.1, 1.0, 10.0)}
    (best,) = [r for r in rows if r["chosen"]]
    assert best["cv_weighted_f1"] == max(r["cv_weighted_f1"] for r in rows)
    assert [r["test_weighted_f1"] is None for r in rows] == [not r["chosen"] for r in rows]
    saved = training.runs_table(spark, f"{training.models_root(spark, root)}/tuned").read().first()
    model = training.load_model(f"{saved['folder']}/model")
    assert model.stages[-1].numFeatures == best["buckets"] and model.stages[-1].getSmoothing() == best["smoothing"]
