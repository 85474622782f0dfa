"""Audited quality, calibrated probabilities, explained predictions and unseen sources."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.operators.model import naive_bayes_stage
from textsieve.plans import explanations, training
from textsieve.plans.inbound import inbound_scores


@pytest.fixture(scope="module")
def scores(spark):
    return {r["message_id"]: r for r in inbound_scores(spark, data_dir("sf0.01")).collect()}


@pytest.fixture(scope="module")
def truth(spark, scores):
    latest = {}
    for r in spark.read.parquet(f"{data_dir('sf0.01')}/message_audits.parquet").collect():
        label = {"spam": 1, "ham": 0}.get((r["label"] or "").strip().lower())
        if label is not None and r["message_id"] in scores:
            latest[r["message_id"]] = max(latest.get(r["message_id"], ()), (r["audited_at"], r["audit_id"], label))
    return {message: value[2] for message, value in latest.items()}


def test_all_contributions_and_the_prior_give_the_margin(spark, scores):
    prior = naive_bayes_stage(training.standard_model(spark, data_dir("sf0.01"))).pi.toArray()
    margins = defaultdict(lambda: prior[1] - prior[0])
    for r in explanations.explain_predictions(spark, data_dir("sf0.01"), k=1_000_000).collect():
        margins[r["message_id"]] += r["contribution"]
        assert r["prediction"] == scores[r["message_id"]]["prediction"]
    assert len(margins) > 1000
    for message, margin in margins.items():
        assert margin == pytest.approx(scores[message]["margin"], abs=1e-6)


def test_threat_patterns_cover_all_spam_of_the_corpus(spark):
    from textsieve.plans.corpus import corpus

    rows = explanations.spam_threat_patterns(spark, data_dir("sf0.01")).collect()
    assert sum(r["texts"] for r in rows) == corpus(spark, data_dir("sf0.01")).where("label = 1").count()
    assert sum(r["share"] for r in rows) == pytest.approx(1)
