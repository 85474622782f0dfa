"""Run one job from the command line and print or save its result.

    python -m textsieve train_and_evaluate /data/spam
    python -m textsieve score_inbound_batch /data/spam --output /data/out/predictions
    python -m textsieve --list

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply); without a master it runs locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from textsieve.plans import campaigns, contributions, corpus, feedback, inbound, retraining, training
from textsieve.session import CLUSTER_SETTINGS, ensure_checkpoint_dir
from textsieve.streaming import jobs as streaming

JOBS = {
    "build_clean_corpus": corpus.build_clean_corpus,
    "publish_corpus_table": corpus.publish_corpus_table,
    "load_sources": corpus.load_sources_report,
    "validate_sources": corpus.validate_sources,
    "source_counts": corpus.source_counts,
    "cleaning_counts": corpus.cleaning_counts,
    "class_distribution": corpus.class_distribution,
    "label_conflicts": corpus.label_conflicts,
    "cross_source_overlap": corpus.cross_source_overlap,
    "top_terms_per_class": corpus.top_terms_per_class,
    "vocabulary_size": corpus.vocabulary_size,
    "bucket_collisions": corpus.bucket_collisions,
    "train_and_evaluate": training.train_and_evaluate,
    "holdout_metrics": training.holdout_metrics,
    "precision_recall": training.precision_recall,
    "confusion_matrix": training.confusion_matrix,
    "roc_curve": training.roc_curve,
    "naive_bayes_params": training.naive_bayes_params,
    "score_samples": training.score_samples,
    "score_inbound_batch": inbound.score_inbound_batch,
    "score_mail_archive": inbound.score_mail_archive,
    "spam_rate_by_sender_domain": inbound.spam_rate_by_sender_domain,
    "sender_reputation": inbound.sender_reputation,
    "metrics_over_time": inbound.metrics_over_time,
    "feature_drift": inbound.feature_drift,
    "emerging_spam_terms": inbound.emerging_spam_terms,
    "message_length_profile": inbound.message_length_profile,
    "apply_user_reports": feedback.apply_user_reports,
    "reporter_agreement": feedback.reporter_agreement,
    "ingest_contributions": contributions.ingest_contributions,
    "flag_suspect_contributions": contributions.flag_suspect_contributions,
    "contributor_agreement": contributions.contributor_agreement,
    "retrain_versioned": retraining.retrain_versioned,
    "retrain_with_feedback": retraining.retrain_with_feedback,
    "weekly_retrain_backtest": retraining.weekly_retrain_backtest,
    "promote_retrained_model": retraining.promote_retrained_model,
    "train_legacy": training.train_legacy,
    "weekly_spam_campaigns": campaigns.weekly_spam_campaigns,
    "stream_model_mistakes": streaming.stream_model_mistakes,
    "score_stream": streaming.score_stream,
    "stream_dedup_deliveries": streaming.stream_dedup_deliveries,
    "stream_report_counts": streaming.stream_report_counts,
    "stream_spam_rate_windows": streaming.stream_spam_rate_windows,
    "stream_ingest_contributions": streaming.stream_ingest_contributions,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m textsieve", description="Run a textsieve job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet; message sources may be <name>.csv")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error("give a known job and the input folder")
    builder = SparkSession.builder.appName(f"textsieve-{args.job}")
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
