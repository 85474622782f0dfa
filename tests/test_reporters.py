"""Trust in reporters equals a plain computation, and beats the majority of unreliable reporters."""

import math
import os
import random

import pytest

from textsieve.operators.reporters import voter_trust


def test_trust_equals_a_plain_loop_and_beats_the_majority(spark):
    # Made-up reporters: two are reliable, five mostly call everything spam; some messages are audited.
    dice = random.Random(6)
    rows, really = [], {}
    for item in range(300):
        really[item] = int(dice.random() < 0.4)
        truth = really[item] if item % 10 == 0 else None
        for voter, right_spam, right_ham in [("model", 0.9, 0.9), ("good", 0.95, 0.95), *((f"bad{i}", 0.9, 0.3) for i in range(5))]:
            if voter == "model" or dice.random() < 0.7:
                right = dice.random() < (right_spam if really[item] else right_ham)
                rows.append((item, voter, bool(really[item]) == right, truth))
    voters, items = voter_trust(spark.createDataFrame(rows, "item int, voter string, spam boolean, truth int"), "model")

    by_item = {}
    for item, voter, spam, truth in rows:
        by_item.setdefault(item, (truth, {}))[1][voter] = spam
    q = {i: sum(v.values()) / len(v) if t is None else t for i, (t, v) in by_item.items()}
    while True:
        prior = (sum(q.values()) + 1) / (len(q) + 2)
        recall = {}
        for voter in {r[1] for r in rows}:
            voted = [(q[i], v[voter]) for i, (_, v) in by_item.items() if voter in v]
            recall[voter] = (
                (sum(p for p, s in voted if s) + 4) / (sum(p for p, _ in voted) + 5),
                (sum(1 - p for p, s in voted if not s) + 4) / (sum(1 - p for p, _ in voted) + 5),
            )
        new = {}
        for i, (t, v) in by_item.items():
            odds = prior / (1 - prior)
            for voter, s in v.items():
                yes, no = recall[voter]
                odds *= yes / (1 - no) if s else (1 - yes) / no
            new[i] = odds / (1 + odds) if t is None else t
        change = max(abs(new[i] - q[i]) for i in q)
        q = new
        if change <= 1e-9:
            break
    found = {r["voter"]: r for r in voters.collect()}
    assert set(found) == set(recall)
    for voter, (yes, no) in recall.items():
        assert math.isclose(found[voter]["spam_recall"], yes, abs_tol=1e-6) and math.isclose(found[voter]["ham_recall"], no, abs_tol=1e-6)
    likely = {r["item"]: r["q"] for r in items.collect()}
    assert likely == pytest.approx(q, abs=1e-6)
    right = sum((likely[i] > 0.5) == bool(really[i]) for i in really)
    assert right > sum((2 * sum(v.values()) > len(v)) == bool(really[i]) for i, (_, v) in by_item.items()) + 20


def test_rounds_write_nothing(spark):
    # Made-up reporters who are right in most cases.
    dice = random.Random(3)
    rows = [(item, voter, (item % 3 == 0) == (dice.random() < 0.9), None) for item in range(100) for voter in ("model", "one", "two", "three")]
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = len(os.listdir(folder))
    voters, items = voter_trust(spark.createDataFrame(rows, "item int, voter string, spam boolean, truth int"), "model")
    assert (voters.count(), items.count()) == (4, 100)
    assert len(os.listdir(folder)) - before <= 2
