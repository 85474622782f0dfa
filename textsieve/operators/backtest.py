"""Week-by-week Naive Bayes models from additive statistics, without refitting per week.

A TF-IDF + multinomial Naive Bayes model is fully determined by the number of
training rows N, the rows per class N_k, the document frequency df_j of each
bucket and the per-class term-frequency sums TF_kj:

    idf_j = ln((N + 1) / (df_j + 1))
    S_kj  = idf_j * TF_kj,  S_k = sum_j S_kj
    log_likelihood_kj = ln((S_kj + 1) / (S_k + V)),  log_prior_k = ln((N_k + 1) / (N + 2))

The training set of a week is the corpus plus the feedback texts known before
the week, one row per cleaned text with the maximum label. Each text changes
state (absent, ham, spam) only in weeks where a report about one of its
messages becomes known, so the statistics of every week are the corpus
statistics plus the running sum of those changes. Changes are aggregated per
(text, week) and per (message, week) before any window, so a window partition
never holds more rows than there are weeks, however hot a text or message is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.time import utc_next_monday
from textsieve.operators.features import NUM_BUCKETS, hashed_term_counts, tokenize
from textsieve.session import ensure_checkpoint_dir

# Up to so many weekly bucket weights (of about 30 bytes) are sent to every task; that's almost four years of weeks.
BROADCAST_WEIGHTS = 2_000_000


def weekly_models(
    corpus: DataFrame,
    reports: DataFrame,
    message_texts: DataFrame,
    weeks: Sequence,
    num_buckets: int = NUM_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Per-week model parameters from the corpus plus feedback known before each week.

    ``corpus``: (text, label) with unique cleaned texts. ``reports``: usable reports
    (report_id, message_id, reported_at, label). ``message_texts``: (message_id, text)
    cleaned feedback texts that may enter training. Returns the bucket table
    (week_start, bucket, idf, ll_0, ll_1) and the class table
    (week_start, train_rows, rows_0, rows_1, log_prior_0, log_prior_1).
    """
    spark = corpus.sparkSession
    ensure_checkpoint_dir(spark)
    V = float(num_buckets)

    # Label of each message from the week its latest report first counts.
    per_message = (
        reports.withColumn("week", utc_next_monday("reported_at"))  # the week a report first counts for
        .groupBy("message_id", "week")
        .agg(F.max(F.struct("reported_at", "report_id", "label"))["label"].alias("lab"))
    )
    by_message = Window.partitionBy("message_id").orderBy("week")
    per_message = per_message.withColumn("prev", F.lag("lab").over(by_message))

    # Per text and week: the change in the number of its known messages labelled spam.
    per_text = (
        per_message.join(message_texts, "message_id")
        .groupBy("text", "week")
        .agg(
            F.sum((F.col("lab") == 1).cast("int") - F.coalesce((F.col("prev") == 1).cast("int"), F.lit(0))).alias("d_spam"),
        )
    )
    by_text = Window.partitionBy("text").orderBy("week")
    running = by_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        per_text.withColumn("spam_messages", F.sum("d_spam").over(running))
        .join(corpus.select("text", F.col("label").alias("corpus_label")), "text", "left")
        .withColumn("state", F.greatest(F.col("corpus_label"), (F.col("spam_messages") > 0).cast("int")))
        .withColumn("before", F.lag("state").over(by_text))
        .withColumn("before", F.when(F.col("before").isNull() & (F.row_number().over(by_text) == 1), F.col("corpus_label")).otherwise(F.col("before")))
    )
    # Changes are at most one row per report; pinning them (reliable checkpoint) keeps the
    # report and delivery aggregations from being recomputed by each statistic below.
    changes = states.where(F.col("before").isNull() | (F.col("before") != F.col("state"))).select(
        "text",
        "week",
        F.col("before").isNull().cast("int").alias("d_rows"),
        ((F.col("state") == 0).cast("int") - F.coalesce((F.col("before") == 0).cast("int"), F.lit(0))).alias("d_0"),
        ((F.col("state") == 1).cast("int") - F.coalesce((F.col("before") == 1).cast("int"), F.lit(0))).alias("d_1"),
    ).checkpoint(eager=True)

    # Corpus statistics (the state before any feedback) and the changes, per bucket.
    corpus_counts = hashed_term_counts(tokenize(corpus), keep=("label",), num_buckets=num_buckets)
    base_buckets = corpus_counts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum(F.when(F.col("label") == 0, F.col("tf")).otherwise(0.0)).alias("tf_0"),
        F.sum(F.when(F.col("label") == 1, F.col("tf")).otherwise(0.0)).alias("tf_1"),
    )
    base = corpus.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n_0"), F.count_if(F.col("label") == 1).alias("n_1")
    ).first()
    # A text's terms are counted beside its changes, since joining them by text would repeat each text for every term.
    delta_buckets = (
        hashed_term_counts(tokenize(changes), keep=("week", "d_rows", "d_0", "d_1"), num_buckets=num_buckets)
        .groupBy("week", "bucket")
        .agg(
            F.sum("d_rows").alias("df"),
            F.sum(F.col("d_0") * F.col("tf")).alias("tf_0"),
            F.sum(F.col("d_1") * F.col("tf")).alias("tf_1"),
        )
    )
    delta_classes = changes.groupBy("week").agg(
        F.sum("d_rows").alias("n"), F.sum("d_0").alias("n_0"), F.sum("d_1").alias("n_1")
    )

    week_list = F.array(*[F.lit(w) for w in weeks])
    stats = ("df", "tf_0", "tf_1")
    # The model of every week has one row per bucket: V x weeks rows, the model's own size.
    # Grid rows carry zeros; running sums add the changes known by each week, then the corpus base.
    grid = (
        spark.range(num_buckets)
        .select(F.col("id").cast("int").alias("bucket"), *[F.lit(0.0).alias(c) for c in stats])
        .withColumn("week", F.explode(week_list))
        .withColumn("is_grid", F.lit(1))
    )
    deltas = delta_buckets.select("bucket", *[F.col(c).cast("double") for c in stats], "week", F.lit(0).alias("is_grid"))
    upto = Window.partitionBy("bucket").orderBy("week").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    base_per_bucket = base_buckets.select("bucket", *[F.col(c).cast("double").alias(f"base_{c}") for c in stats])
    per_bucket = (
        grid.unionByName(deltas)
        .select("bucket", "week", "is_grid", *[F.sum(c).over(upto).alias(c) for c in stats])
        .where(F.col("is_grid") == 1)
        .join(F.broadcast(base_per_bucket), "bucket", "left")  # at most V rows
        .select("bucket", "week", *[(F.col(c) + F.coalesce(F.col(f"base_{c}"), F.lit(0.0))).alias(c) for c in stats])
        .checkpoint(eager=True)
    )

    counts = ("n", "n_0", "n_1")
    class_grid = spark.createDataFrame([(w,) for w in weeks], "week date").select(
        "week", *[F.lit(0.0).alias(c) for c in counts], F.lit(1).alias("is_grid")
    )
    class_deltas = delta_classes.select("week", *[F.col(c).cast("double") for c in counts], F.lit(0).alias("is_grid"))
    upto_all = Window.orderBy("week").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # at most weeks + change weeks rows
    classes = (
        class_grid.unionByName(class_deltas)
        .select("week", "is_grid", *[(F.sum(c).over(upto_all) + F.lit(float(base[c]))).alias(c) for c in counts])
        .where(F.col("is_grid") == 1)
        .select(
            F.col("week").alias("week_start"),
            F.col("n").cast("bigint").alias("train_rows"),
            F.col("n_0").cast("bigint").alias("rows_0"),
            F.col("n_1").cast("bigint").alias("rows_1"),
            F.log((F.col("n_0") + 1) / (F.col("n") + 2)).alias("log_prior_0"),
            F.log((F.col("n_1") + 1) / (F.col("n") + 2)).alias("log_prior_1"),
            F.col("n").alias("_n"),
        )
    )

    weighted = per_bucket.join(F.broadcast(classes.select(F.col("week_start").alias("week"), "_n")), "week").withColumn(
        "idf", F.log((F.col("_n") + 1) / (F.col("df") + 1))
    ).withColumn("s_0", F.col("idf") * F.col("tf_0")).withColumn("s_1", F.col("idf") * F.col("tf_1"))
    totals = weighted.groupBy("week").agg(F.sum("s_0").alias("total_0"), F.sum("s_1").alias("total_1"))
    buckets = weighted.join(F.broadcast(totals), "week").select(
        F.col("week").alias("week_start"),
        "bucket",
        "idf",
        F.log((F.col("s_0") + 1) / (F.col("total_0") + V)).alias("ll_0"),
        F.log((F.col("s_1") + 1) / (F.col("total_1") + V)).alias("ll_1"),
    )
    return buckets, classes.drop("_n")


def score_weekly(tests: DataFrame, buckets: DataFrame, classes: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Score ``tests`` (week_start, message_id, label, text cleaned) with each week's model.

    ``margin = log_prior_1 - log_prior_0 + sum_j tf_j * idf_j * (ll_1j - ll_0j)``; a text
    without tokens gets the prior difference alone.
    """
    counts = hashed_term_counts(tokenize(tests), keep=("week_start", "message_id"), num_buckets=num_buckets)
    weights = buckets.select("week_start", "bucket", (F.col("idf") * (F.col("ll_1") - F.col("ll_0"))).alias("w"))
    # A frequent word's bucket is a hot join key, so the weights are broadcast as long as they are few.
    if classes.count() * num_buckets <= BROADCAST_WEIGHTS:
        weights = F.broadcast(weights)
    sums = counts.join(weights, ["week_start", "bucket"]).groupBy("week_start", "message_id").agg(
        F.sum(F.col("tf") * F.col("w")).alias("s")
    )
    priors = classes.select("week_start", (F.col("log_prior_1") - F.col("log_prior_0")).alias("p"))
    scored = tests.drop("text").join(sums, ["week_start", "message_id"], "left").join(F.broadcast(priors), "week_start")
    margin = F.col("p") + F.coalesce(F.col("s"), F.lit(0.0))
    return scored.select("week_start", "message_id", "label", margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))
