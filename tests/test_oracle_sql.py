"""Each query with reference SQL returns exactly what the SQL states, at sf0.01 and on odd rows."""

import os

import pytest

from tests.compare import TABLES, duckdb_rows, spark_rows
from tests.conftest import data_dir
from textsieve.plans import corpus, inbound, training
from textsieve.plans.oracle import ORACLE_SQL
from textsieve.streaming import jobs as streaming

QUERIES = {
    "map_source_columns": corpus.map_source_columns,
    "union_sources": corpus.union_sources,
    "constant_label_corpus": corpus.constant_label_corpus,
    "binarize_label": corpus.binarize_label,
    "map_label_values": corpus.map_label_values,
    "cleaning_counts": corpus.cleaning_counts,
    "class_distribution": corpus.class_distribution,
    "class_distribution_by_source": corpus.class_distribution_by_source,
    "label_conflicts": corpus.label_conflicts,
    "cross_source_overlap": corpus.cross_source_overlap,
    "source_counts": corpus.source_counts,
    "load_sources": corpus.load_sources_report,
    "validate_sources": corpus.validate_sources,
    "train_test_split": corpus.train_test_split,
    "build_clean_corpus": corpus.build_clean_corpus,
    "publish_corpus_table": corpus.publish_corpus_table,
    "normalize_text": inbound.normalize_text,
    "normalize_text_legacy": inbound.normalize_text_legacy,
    "dedup_deliveries": inbound.dedup_deliveries,
    "stream_ingest_contributions": streaming.stream_ingest_contributions,
    "stream_report_counts": streaming.stream_report_counts,
    "tokenize_messages": corpus.tokenize_messages,
    "top_terms_per_class": corpus.top_terms_per_class,
    "hashed_term_counts": corpus.hashed_term_counts,
    "bucket_collisions": corpus.bucket_collisions,
    "idf_weights": training.idf_weights,
    "tfidf_features": training.tfidf_features,
    "naive_bayes_params": training.naive_bayes_params,
    "score_batch": training.score_batch,
    "model_round_trip": training.model_round_trip,
    "confusion_counts": training.confusion_counts,
    "confusion_matrix": training.confusion_matrix,
    "holdout_metrics": training.holdout_metrics,
    "precision_recall": training.precision_recall,
    "roc_curve": training.roc_curve,
    "train_and_evaluate": training.train_and_evaluate,
    "score_inbound_batch": inbound.score_inbound_batch,
    "score_stream": streaming.score_stream,
    "score_mail_archive": inbound.score_mail_archive,
    "spam_rate_by_sender_domain": inbound.spam_rate_by_sender_domain,
    "metrics_over_time": inbound.metrics_over_time,
    "emerging_spam_terms": inbound.emerging_spam_terms,
    "feature_drift": inbound.feature_drift,
    "sender_reputation": inbound.sender_reputation,
    "score_raw_text_legacy": training.score_raw_text_legacy,
    "score_samples": training.score_samples,
    "prediction_preview": inbound.prediction_preview,
    "sample_source": corpus.sample_mail_archive,
    "stream_spam_rate_windows": streaming.stream_spam_rate_windows,
}

FOLDERS = [data_dir("sf0.01"), data_dir("odd")]


def test_every_statement_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, folder):
    folder = os.path.normpath(folder)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    got = spark_rows(QUERIES[name](spark, folder))
    want = duckdb_rows(ORACLE_SQL[name], folder, TABLES)
    assert got == want
