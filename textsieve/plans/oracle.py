"""Reference SQL (DuckDB) per query name, for the queries whose result SQL can state."""

from textsieve.plans import corpus_sql as c
from textsieve.plans import inbound_sql as i
from textsieve.plans import model_sql as m
from textsieve.plans.training import SAMPLE_MESSAGES

ORACLE_SQL: dict[str, str] = {
    "map_source_columns": c.MAP_SOURCE_COLUMNS_SQL,
    "union_sources": c.UNION_SOURCES_SQL,
    "constant_label_corpus": c.CONSTANT_LABEL_CORPUS_SQL,
    "binarize_label": c.BINARIZE_LABEL_SQL,
    "map_label_values": c.MAP_LABEL_VALUES_SQL,
    "cleaning_counts": c.CLEANING_COUNTS_SQL,
    "class_distribution": c.CLASS_DISTRIBUTION_SQL,
    "class_distribution_by_source": c.CLASS_DISTRIBUTION_BY_SOURCE_SQL,
    "label_conflicts": c.LABEL_CONFLICTS_SQL,
    "cross_source_overlap": c.CROSS_SOURCE_OVERLAP_SQL,
    "source_counts": c.SOURCE_COUNTS_SQL,
    "load_sources": c.LOAD_SOURCES_SQL,
    "validate_sources": c.VALIDATE_SOURCES_SQL,
    "train_test_split": c.TRAIN_TEST_SPLIT_SQL,
    "build_clean_corpus": c.CORPUS_SQL,
    "publish_corpus_table": c.CORPUS_SQL,
    "normalize_text": i.NORMALIZE_TEXT_SQL,
    "normalize_text_legacy": i.NORMALIZE_TEXT_LEGACY_SQL,
    "dedup_deliveries": i.DEDUP_DELIVERIES_SQL,
    "stream_ingest_contributions": i.INGEST_CONTRIBUTIONS_SQL,
    "stream_report_counts": i.STREAM_REPORT_COUNTS_SQL,
    "tokenize_messages": m.TOKENIZE_MESSAGES_SQL,
    "top_terms_per_class": m.TOP_TERMS_PER_CLASS_SQL,
    "hashed_term_counts": m.HASHED_TERM_COUNTS_SQL,
    "bucket_collisions": m.BUCKET_COLLISIONS_SQL,
    "idf_weights": m.IDF_WEIGHTS_SQL,
    "tfidf_features": m.TFIDF_FEATURES_SQL,
    "naive_bayes_params": m.NAIVE_BAYES_PARAMS_SQL,
    "score_batch": m.SCORE_BATCH_SQL,
    "model_round_trip": m.MODEL_ROUND_TRIP_SQL,
    "confusion_counts": m.CONFUSION_COUNTS_SQL,
    "confusion_matrix": m.CONFUSION_MATRIX_SQL,
    "holdout_metrics": m.HOLDOUT_METRICS_SQL,
    "precision_recall": m.PRECISION_RECALL_SQL,
    "roc_curve": m.ROC_CURVE_SQL,
    "train_and_evaluate": m.TRAIN_AND_EVALUATE_SQL,
    "score_inbound_batch": m.SCORE_INBOUND_BATCH_SQL,
    "score_stream": m.SCORE_STREAM_SQL,
    "score_mail_archive": m.SCORE_MAIL_ARCHIVE_SQL,
    "spam_rate_by_sender_domain": m.SPAM_RATE_BY_SENDER_DOMAIN_SQL,
    "metrics_over_time": m.METRICS_OVER_TIME_SQL,
    "emerging_spam_terms": m.EMERGING_SPAM_TERMS_SQL,
    "feature_drift": m.FEATURE_DRIFT_SQL,
    "sender_reputation": m.SENDER_REPUTATION_SQL,
    "score_raw_text_legacy": m.SCORE_RAW_TEXT_LEGACY_SQL,
    "score_samples": m.score_samples_sql(SAMPLE_MESSAGES),
    "prediction_preview": m.PREDICTION_PREVIEW_SQL,
    "sample_source": c.SAMPLE_SOURCE_SQL,
    "stream_spam_rate_windows": m.STREAM_SPAM_RATE_WINDOWS_SQL,
}
