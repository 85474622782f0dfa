"""Queries without a fixed SQL result, checked against exact brute force within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.functions import clean_text
from textsieve.operators.deliveries import first_deliveries
from textsieve.operators.features import tokenize
from textsieve.plans import corpus, inbound, training


def test_length_quantiles_are_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = {r["channel"]: r for r in inbound.message_length_profile(spark, root).collect()}
    first = first_deliveries(spark.read.parquet(f"{root}/inbound_messages.parquet"))
    lengths = {}
    for r in first.select("channel", F.length(clean_text(F.col("body"))).alias("n")).collect():
        lengths.setdefault(r["channel"], []).append(r["n"])
    for channel, values in lengths.items():
        values.sort()
        row = got[channel]
        assert row["messages"] == len(values) and row["max_length"] == values[-1]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(values) + 1


def test_vocabulary_size_is_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r["source"]: r for r in corpus.vocabulary_size(spark, root).collect()}
    tokens = tokenize(corpus.cleaned_rows(spark, root)).select("source", F.explode("filtered_tokens").alias("t"))
    exact = {r["source"]: (r["d"], r["n"]) for r in tokens.groupBy("source").agg(F.count_distinct("t").alias("d"), F.count("t").alias("n")).collect()}
    exact["all"] = (tokens.select("t").distinct().count(), tokens.count())
    assert got.keys() == exact.keys()
    for source, (distinct, total) in exact.items():
        assert got[source]["tokens"] == total
        assert abs(got[source]["distinct_tokens"] - distinct) <= 0.05 * distinct


def test_random_split_is_disjoint_and_complete(spark):
    root = data_dir("sf0.01")
    split = corpus.random_split_legacy(spark, root)
    rows = split.collect()
    texts = [r["text"] for r in rows]
    assert len(texts) == len(set(texts)) == corpus.corpus(spark, root).count()
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.7 < share < 0.9


def test_samples_score_after_reload_with_nulls_and_repeats(spark):
    root = data_dir("sf0.01")
    # Made-up messages, including a null and a repeat.
    messages = ["WIN a FREE prize now!!!", None, "win a free prize now", "Lunch at noon?", "Lunch at noon?"]
    got = training.score_samples(spark, root, messages).collect()
    assert [r["text"] for r in got] == messages
    assert got[0]["margin"] == pytest.approx(got[2]["margin"])
    assert got[3]["margin"] == pytest.approx(got[4]["margin"])
    model = training.standard_run(spark, root).model
    fresh = training.score_messages(spark, model, messages).collect()
    assert [r["margin"] for r in fresh] == pytest.approx([r["margin"] for r in got])
    assert all(r["prediction"] in (0.0, 1.0) for r in got)
