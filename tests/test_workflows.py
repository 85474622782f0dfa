"""Whole jobs over changing inputs: new and damaged source files, republishing, promotion, campaigns."""

import shutil

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir
from textsieve.functions import clean_text
from textsieve.functions.time import utc_week_start
from textsieve.operators.features import tokenize
from textsieve.plans import campaigns, corpus, training
from textsieve.streaming import jobs


def _messages(first, last):
    """CSV lines of messages made up for the test, every other one spam."""
    return "".join(f'{"spam" if i % 2 else "ham"},"made up message, number {i} {"prize" if i % 2 else "lunch"}"\n' for i in range(first, last))


@pytest.fixture
def csv_root(tmp_path):
    (tmp_path / "sms_messages.csv").mkdir()
    (tmp_path / "sms_messages.csv" / "a.csv").write_text("v1,v2\n" + _messages(0, 60))
    return tmp_path


def test_training_on_csv_follows_new_files(spark, csv_root):
    root = str(csv_root)
    assert training.train_and_evaluate(spark, root).first()["corpus_rows"] == 60
    tested = training.holdout_metrics(spark, root).first()["test_rows"]
    (csv_root / "sms_messages.csv" / "b.csv").write_text("v1,v2\n" + _messages(60, 160))
    published = corpus.corpus_table(spark, root).current_version()
    assert training.holdout_metrics(spark, root).first()["test_rows"] > tested
    # Reporting trains on the new files but publishes nothing.
    assert corpus.corpus_table(spark, root).current_version() == published
    assert training.train_and_evaluate(spark, root).first()["corpus_rows"] == 160


def test_a_damaged_source_is_reported_and_the_others_load(spark, csv_root):
    (csv_root / "labelled_mails.parquet").write_bytes(b"this is no Parquet file")
    earlier = corpus.build_clean_corpus(spark, str(csv_root))
    status = {r["source"]: r for r in corpus.source_status_table(spark, str(csv_root)).read().collect()}
    assert status["sms_messages"]["status"] == "loaded" and status["sms_messages"]["rows"] == 60
    assert status["labelled_mails"]["status"] == "failed" and len(status["labelled_mails"]["reason"]) > 20
    corpus.build_clean_corpus(spark, str(csv_root))
    assert earlier.count() == 60  # a result read before the corpus was published again


def test_campaigns_equal_a_search_over_all_items(spark):
    root = data_dir("sf0.01")
    usual = {t for r in tokenize(corpus.corpus(spark, root)).select("filtered_tokens").collect() for t in r[0]}
    items = campaigns.known_spam(spark, root).withColumn("text", clean_text(F.col("text"))).where("text is not null")
    groups = []  # (week, items, all their words)
    for row in tokenize(items).select(utc_week_start("seen_at").alias("week"), "item", "filtered_tokens").collect():
        words = set(row["filtered_tokens"]) - usual
        joined = [g for g in groups if g[0] == row["week"] and any(words & w for w in g[1].values())]
        groups = [g for g in groups if g not in joined]
        groups.append((row["week"], {row["item"]: words} | {k: w for g in joined for k, w in g[1].items()}))
    expected = []
    for week, members in groups:
        held = [t for words in members.values() for t in words]
        shared = sorted({t for t in held if held.count(t) > 1}) if len(members) > 1 else []
        if shared:
            expected.append((week, shared[0], shared, len(members)))
    found = campaigns.weekly_spam_campaigns(spark, root).select("week_start", "campaign", "tokens", "messages").collect()
    assert sorted(tuple(r) for r in found) == sorted(expected) and found
