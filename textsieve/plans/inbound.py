"""Jobs over inbound mail and SMS traffic: de-duplication, cleaning, scoring and monitoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions import clean_text, legacy_clean_text, mailbox_of, sender_domain
from textsieve.functions.time import utc_month_start, utc_week_start
from textsieve.operators.corpus import MIN_LENGTH
from textsieve.operators.deliveries import FIRST_DELIVERY_COLUMNS, first_deliveries, with_message_text
from textsieve.operators.features import NUM_BUCKETS, hashed_term_counts, hashing_tf, tokenize, vector_entries
from textsieve.operators.metrics import grouped_metrics
from textsieve.operators.model import prediction_preview as preview
from textsieve.operators.model import score
from textsieve.plans import corpus as corpus_jobs
from textsieve.plans import feedback as feedback_jobs
from textsieve.plans.training import standard_model
from textsieve.session import ensure_checkpoint_dir, workspace
from textsieve.sources.catalog import publish_table
from textsieve.sources.loading import read_table

PREDICTIONS_TABLE = "inbound_predictions"


def inbound(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inbound_messages")


def dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per message id with its first delivery's values and the number of deliveries."""
    return first_deliveries(inbound(spark, root))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Default cleaning of every inbound body, repeats kept."""
    body = clean_text(F.col("body"))
    return inbound(spark, root).select("message_id", body.alias("body_clean"), F.length(body).cast("int").alias("clean_length"))


def normalize_text_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The legacy cleaning order on every inbound body; ``kept`` is its length filter."""
    body = legacy_clean_text(F.col("body"))
    return inbound(spark, root).select("message_id", body.alias("body_legacy"), (F.length(body) > MIN_LENGTH).alias("kept"))


def message_length_profile(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum of cleaned body length per channel, first deliveries only."""
    # Lengths are computed where rows are read; only (arrival, channel, length) is shuffled
    # to keep each message's first delivery.
    rows = inbound(spark, root).select(
        "message_id", "received_at", "channel", F.length(clean_text(F.col("body"))).alias("length")
    )
    first = rows.groupBy("message_id").agg(F.min(F.struct("received_at", "channel", "length")).alias("_f"))
    lengths = first.select(F.col("_f.channel").alias("channel"), F.col("_f.length").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"), q.alias("_q"), F.max("length").cast("int").alias("max_length")
    ).select(
        "channel",
        "messages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
        "max_length",
    )


def inbound_scores(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """Scores of the first delivery of every message id, with its arrival time and sender (not written).

    Scoring is per row and needs no shuffle, so every delivery is scored where it is
    read, and only the small result (arrival, sender, subject, scores) is shuffled to
    keep the earliest delivery per id. Message bodies never cross the network. Ties
    on arrival time are broken by sender, subject and margin. With ``only``, just the
    messages whose ``message_id`` it holds are scored.
    """
    model = standard_model(spark, root)
    rows = with_message_text(inbound(spark, root).select(*FIRST_DELIVERY_COLUMNS))
    if only is not None:
        rows = rows.join(only.select("message_id").distinct(), "message_id", "left_semi")
    scored = score(model, rows, keep=["message_id", "received_at", "sender", "subject"])
    earliest = F.min(F.struct("received_at", "sender", "subject", "margin", "spam_probability", "prediction"))
    return scored.groupBy("message_id").agg(earliest.alias("_f")).select(
        "message_id",
        *[F.col(f"_f.{c}").alias(c) for c in ("received_at", "sender", "margin", "spam_probability", "prediction")],
    )


def score_inbound_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every inbound message once and write the predictions table, replacing an earlier run."""
    scored = inbound_scores(spark, root).drop("sender")
    location = f"{workspace(spark, root)}/tables/{corpus_jobs.CATALOG_DB}/{PREDICTIONS_TABLE}"
    return publish_table(spark, scored, corpus_jobs.CATALOG_DB, PREDICTIONS_TABLE, location)


def score_mail_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per mailbox of the unlabelled archive: stored messages, those predicted spam, mean probability."""
    archive = read_table(spark, root, "mail_archive").withColumnRenamed("message", "text")
    # Scored where it is read, so that only paths and scores are shuffled to count each file once.
    scored = score(standard_model(spark, root), archive, keep=["file"])
    files = scored.groupBy("file").agg(F.min(F.struct("spam_probability", "prediction")).alias("_s")).select("file", "_s.*")
    return files.groupBy(mailbox_of("file").alias("mailbox")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("prediction") == 1).cast("bigint").alias("spam_messages"),
        F.avg("spam_probability").alias("mean_probability"),
    ).select("mailbox", "messages", "spam_messages", (F.col("spam_messages") / F.col("messages")).alias("spam_share"), "mean_probability")


def spam_rate_by_sender_domain(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and user-reported spam per sender domain."""
    scored = inbound_scores(spark, root).select("message_id", sender_domain("sender").alias("domain"), "prediction")
    reported = feedback_jobs.current_labels(spark, root).select("message_id", F.col("label").alias("reported"))
    joined = scored.where(F.col("domain").isNotNull()).join(reported, "message_id", "left")
    return joined.groupBy("domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("prediction") == 1).cast("bigint").alias("predicted_spam"),
        F.count_if(F.col("reported") == 1).cast("bigint").alias("reported_spam"),
    ).select("domain", "messages", "predicted_spam", "reported_spam", (F.col("predicted_spam") / F.col("messages")).alias("spam_share"))


def metrics_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Weekly accuracy, precision and recall of the saved model on user-labelled messages."""
    labelled = feedback_jobs.current_labels(spark, root).select("message_id", "label")
    scored = inbound_scores(spark, root).select("message_id", "received_at", "prediction")
    joined = labelled.join(scored, "message_id").withColumn("week_start", utc_week_start("received_at"))
    return grouped_metrics(joined, ["week_start"]).select(
        "week_start", F.col("messages").cast("bigint"), "accuracy", "precision", "recall"
    )


def feature_drift(spark: SparkSession, root: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Population stability index of add-one-smoothed bucket shares, corpus vs each month of traffic.

    ``psi = sum_j (p_j - q_j) ln(p_j / q_j)`` over all V buckets, with
    ``p_j = (c_j + 1) / (C + V)`` for the month and ``q_j = (b_j + 1) / (Q + V)``
    for the corpus. Every bucket a month does not use has ``p_j = 1 / (C + V)``,
    so the sum splits into a closed form over baseline totals plus a correction
    for the buckets the month uses. Only those buckets are joined to the
    baseline (at most V rows), and no month x bucket grid is built.
    """
    V = float(num_buckets)
    # At most V rows, so they may pass through the driver; the constants and the join below then share one pass over the corpus.
    terms = hashed_term_counts(tokenize(corpus_jobs.corpus(spark, root)), num_buckets=num_buckets)
    used_buckets = terms.groupBy("bucket").agg(F.sum("tf").alias("b")).collect()
    baseline = spark.createDataFrame(used_buckets, "bucket int, b double")
    stats = baseline.agg(
        F.coalesce(F.sum("b"), F.lit(0.0)).alias("Q"),
        F.count(F.lit(1)).alias("used"),
        F.coalesce(F.sum(F.log(F.col("b") + 1)), F.lit(0.0)).alias("sum_log"),
        F.coalesce(F.sum((F.col("b") + 1) * F.log(F.col("b") + 1)), F.lit(0.0)).alias("sum_xlog"),
    ).first()
    B = float(stats["Q"]) + V
    used = int(stats["used"])
    unused = V - used
    # s1 = sum_j ln q_j and s2 = sum_j q_j ln q_j over all V buckets, with q_j = (b_j + 1) / B.
    s1 = float(stats["sum_log"]) - used * math.log(B) + unused * math.log(1.0 / B)
    s2 = (float(stats["sum_xlog"]) - math.log(B) * (float(stats["Q"]) + used)) / B + unused * (1.0 / B) * math.log(1.0 / B)

    # Texts become bucket counts where they are read; only those are shuffled to keep each message's first delivery.
    deliveries = with_message_text(inbound(spark, root).select(*FIRST_DELIVERY_COLUMNS))
    tokens = tokenize(deliveries.withColumn("text", clean_text(F.col("text"))))
    counted = hashing_tf("filtered_tokens", "vector", num_buckets).transform(tokens)
    earliest = F.min(F.struct("received_at", "sender", "subject", vector_entries("vector").alias("counts")))
    first = counted.groupBy("message_id").agg(earliest.alias("_f")).select(
        utc_month_start("_f.received_at").alias("month"), F.col("_f.counts").alias("counts")
    )
    messages = first.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    per_bucket = (
        first.select("month", F.explode("counts").alias("_c"))
        .groupBy("month", F.col("_c.bucket").alias("bucket"))
        .agg(F.sum("_c.tf").alias("month_tf"))
    )
    totals = per_bucket.groupBy("month").agg(F.sum("month_tf").alias("month_total"))
    A = F.col("month_total") + F.lit(V)
    p = (F.col("month_tf") + 1) / A
    p0 = F.lit(1.0) / A
    q = (F.coalesce(F.col("b"), F.lit(0.0)) + 1) / F.lit(B)

    def term(pp, qq):
        return (pp - qq) * (F.log(pp) - F.log(qq))

    # sum_j over all buckets of term(1/A, q_j) = -V ln A / A - s1 / A + ln A + s2
    uniform = -F.lit(V) * F.log(A) / A - F.lit(s1) / A + F.log(A) + F.lit(s2)
    psi = (
        per_bucket.join(F.broadcast(baseline), "bucket", "left")  # baseline has at most V rows
        .join(totals, "month")
        .groupBy("month", "month_total")
        .agg(F.sum(term(p, q) - term(p0, q)).alias("correction"))
        .select("month", (F.col("correction") + uniform).alias("psi"))
    )
    # A month whose messages carry no token uses no bucket: C = 0 and every p_j = 1 / V.
    empty = -V * math.log(V) / V - s1 / V + math.log(V) + s2
    return messages.join(psi, "month", "left").select("month", "messages", F.coalesce("psi", F.lit(empty)).alias("psi"))


def emerging_spam_terms(spark: SparkSession, root: str, k: int = 20, days: int = 28) -> DataFrame:
    """Tokens far more common in recently reported spam than in the corpus's spam."""
    corpus_spam = tokenize(corpus_jobs.corpus(spark, root).where(F.col("label") == 1))
    latest = inbound(spark, root).agg(F.max("received_at")).scalar()
    recent = (
        feedback_jobs.current_labels(spark, root)
        .where((F.col("label") == 1) & (F.col("received_at") >= latest - F.expr(f"INTERVAL {days} DAYS")))
        .select(clean_text(F.col("text")).alias("text"))
    )
    current_tokens = tokenize(recent)
    ensure_checkpoint_dir(spark)
    # One pass over each side: the null token stands for every message, so its counts are the numbers of messages.
    terms = (
        _distinct_tokens(current_tokens, "current_df", "baseline_df")
        .unionByName(_distinct_tokens(corpus_spam, "baseline_df", "current_df"))
        .groupBy("token")
        .agg(F.sum("current_df").alias("current_df"), F.sum("baseline_df").alias("baseline_df"))
        .checkpoint()
    )
    messages = terms.where(F.col("token").isNull()).first() or {"current_df": 0, "baseline_df": 0}
    scored = terms.where(F.col("token").isNotNull() & (F.col("current_df") > 0)).withColumn(
        "score",
        F.log((F.col("current_df") + 1) / F.lit(messages["current_df"] + 2.0))
        - F.log((F.col("baseline_df") + 1) / F.lit(messages["baseline_df"] + 2.0)),
    )
    top = scored.orderBy(F.col("score").desc(), F.col("token").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("token").asc())).cast("int").alias("rank"),
        "token",
        F.col("current_df").cast("bigint"),
        "baseline_df",
        "score",
    )


def _distinct_tokens(tokens_df: DataFrame, counted: str, other: str) -> DataFrame:
    """A row per message and distinct token, and one with a null token per message."""
    tokens = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("filtered_tokens"))
    return tokens_df.select(F.explode(tokens).alias("token"), F.lit(1).alias(counted), F.lit(0).alias(other))


def sender_reputation(spark: SparkSession, root: str, window_days: int = 28, step_days: int = 7) -> DataFrame:
    """Report-confirmed spam rate per sender domain over sliding windows of first arrival.

    Windows are ``window_days`` long and start every ``step_days`` (UTC, aligned to
    the epoch), so each message falls into ``window_days / step_days`` windows.
    ``reported`` counts messages with a current user-report label, ``reported_spam``
    those labelled spam, and ``spam_rate = (reported_spam + 1) / (reported + 2)`` is the
    add-one smoothed rate used for blocking decisions.
    """
    first = first_deliveries(inbound(spark, root).select("message_id", "received_at", "sender"))
    labels = feedback_jobs.current_labels(spark, root).select("message_id", "label")
    rows = first.select("message_id", "received_at", sender_domain("sender").alias("domain")).where(
        F.col("domain").isNotNull()
    ).join(labels, "message_id", "left")
    window = F.window("received_at", f"{window_days} days", f"{step_days} days")
    grouped = rows.groupBy(window.alias("w"), "domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count("label").cast("bigint").alias("reported"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("reported_spam"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "domain",
        "messages",
        "reported",
        "reported_spam",
        ((F.col("reported_spam") + 1) / (F.col("reported") + 2)).alias("spam_rate"),
    )


def prediction_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` inbound messages by id with their text cut to 50 characters and prediction."""
    messages = inbound(spark, root).select(*FIRST_DELIVERY_COLUMNS)
    shown = messages.select(F.col("message_id").alias("shown")).distinct().orderBy("shown").limit(rows)
    # Only the deliveries of the few messages shown are shuffled and scored.
    messages = messages.join(F.broadcast(shown), F.col("message_id").eqNullSafe(F.col("shown")), "left_semi")
    scored = score(standard_model(spark, root), with_message_text(first_deliveries(messages)), keep=["message_id", "text"])
    return preview(scored, rows=rows, order_by=["message_id"])
