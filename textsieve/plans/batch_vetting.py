"""What each contributed batch alone would do to the spam model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.features import NUM_BUCKETS
from textsieve.operators.tuning import COUNTS, KEY, bucket_entries, model_weights, measure_models
from textsieve.plans.contributions import classify_contributions
from textsieve.plans.training import evaluation_run
from textsieve.session import ensure_checkpoint_dir
from textsieve.sources.loading import read_table

NO_BATCH = -1


def vet_contribution_batches(spark: SparkSession, root: str) -> DataFrame:
    """For each contributed batch, the model's quality on the test rows if the training rows gained that batch only.

    No model is fitted anew: the batch's changes to the counts that define a model
    are added to those of the training rows. ``log_loss`` and ``weighted_f1``
    stand beside the standard model's. Texts that are test rows are never used.
    """
    ensure_checkpoint_dir(spark)
    run = evaluation_run(spark, root)
    samples = classify_contributions(read_table(spark, root, "contributed_samples"))
    batches = samples.groupBy("batch").agg(F.max_by("review_state", "sample_id").alias("review_state"), F.count("*").alias("samples"))
    numbered = [(number, *row) for number, row in enumerate(batches.orderBy("batch").collect())]
    batches = spark.createDataFrame(numbered, "fold int, batch string, review_state string, samples bigint")

    usable = samples.where("reason is null").join(run.test.select(F.col("text").alias("clean_text")), "clean_text", "left_anti")
    texts = usable.groupBy("batch", "clean_text").agg(F.max("mapped_label").cast("int").alias("label"), F.count("*").alias("used"))
    known = run.train.select(F.col("text").alias("clean_text"), F.col("label").alias("known"))
    texts = texts.join(known, "clean_text", "left").join(batches.select("fold", "batch"), "batch").checkpoint()
    used = texts.groupBy("fold").agg(F.sum("used").alias("used_samples"), F.count_if(F.col("known").isNull()).alias("new_texts"))

    # A text is new, or turns from ham to spam; others change nothing. ``row`` says which.
    changed = texts.where("known is null or label > known").select(
        F.col("known").isNull().alias("row"), F.col("clean_text").alias("text"), "label", "fold"
    )
    tf, new = F.col("tf"), F.col("row")
    changes = bucket_entries(changed, [NUM_BUCKETS]).groupBy(*KEY).agg(
        F.sum(new.cast("int")).alias("df"),
        F.sum(F.when(~new, -tf).when(F.col("label") == 0, tf).otherwise(0.0)).alias("tf_0"),
        F.sum(F.when(F.col("label") == 1, tf).otherwise(0.0)).alias("tf_1"),
    )
    entries = bucket_entries(run.split.select(F.lit(None).alias("row"), "text", "label", F.col("split").alias("fold")), [NUM_BUCKETS])
    trained = F.col("fold") == "train"
    base = entries.groupBy("buckets", "bucket").agg(  # terms of test rows only have zeros
        F.count_if(trained).alias("df"), *[F.sum(F.when(trained & (F.col("label") == k), tf).otherwise(0.0)).alias(f"tf_{k}") for k in (0, 1)]
    )
    models = F.explode(F.sequence(F.lit(NO_BATCH), F.lit(len(numbered) - 1))).alias("fold")
    counts = base.select("buckets", models, "bucket", *COUNTS).union(changes.select(*KEY, *COUNTS)).groupBy(*KEY)
    weights = model_weights(counts.agg(*[F.sum(c).alias(c) for c in COUNTS]).checkpoint(), [1.0])

    quality = measure_models(run.test, weights.select("fold", "bucket", F.col("weights")[0].alias("weight")), NUM_BUCKETS).checkpoint()
    standard = quality.where(F.col("fold") == NO_BATCH).first()
    figures = [F.lit(standard[c] if standard else None).cast("double").alias(f"base_{c}") for c in ("log_loss", "weighted_f1")]
    return batches.join(used, "fold", "left").join(quality, "fold", "left").select(
        "batch",
        "review_state",
        "samples",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("used_samples", "new_texts")],
        "log_loss",
        "weighted_f1",
        *figures,
    )
