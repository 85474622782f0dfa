"""Near copies against a comparison of all pairs, and a split that keeps them together."""

import random

import pytest

from tests.conftest import data_dir
from textsieve.plans import training, tuning


def made_up_texts():
    """Templates with changing words, chains of small edits, reordered words, and unrelated texts."""
    dice = random.Random(5)
    word = lambda: f"w{int(dice.paretovariate(0.7)) % 3000}"
    texts = ["", "one", "one two", "two one", "one two two"]
    for _ in range(12):
        template = [word() for _ in range(dice.randrange(5, 30))]
        for _ in range(dice.randrange(1, 40)):
            text = list(template)
            for _ in range(dice.randrange(4)):
                text[dice.randrange(len(text))] = word()
            texts.append(" ".join(text))
    chain = [f"c{i}" for i in range(12)]
    for i in range(12):
        chain = chain[1:] + [f"d{i}"]
        texts.append(" ".join(chain))
    return texts + [" ".join(word() for _ in range(dice.randrange(1, 12))) for _ in range(200)]


def texts_of_common_words(count, start):
    """Texts that all share words, but hardly ever most of them."""
    dice = random.Random(start)
    return [(i, " ".join(f"w{k}" for k in dice.sample(range(40), 12))) for i in range(start, start + count)]


def test_near_copies_are_never_split(spark):
    plain, grouped = tuning.train_without_leaks(spark, data_dir("sf0.01")).collect()
    assert (plain["split"], grouped["split"]) == ("plain", "grouped")
    assert grouped["leaked_rows"] == 0
    assert plain["train_rows"] + plain["test_rows"] == grouped["train_rows"] + grouped["test_rows"]
    standard = training.evaluation_run(spark, data_dir("sf0.01"))
    train, test = ([set(r["text"].split(" ")) for r in part.collect()] for part in (standard.train, standard.test))
    assert plain["leaked_rows"] == sum(any(10 * len(a & b) >= 7 * len(a | b) for b in train) for a in test)
