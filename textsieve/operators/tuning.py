"""Cross-validation of the spam model from one table of counts, without refitting per fold.

The TF-IDF + Naive Bayes model follows from sums over its training rows: rows,
rows per class, document frequencies and term counts per class. All of them are
additive, so they are counted once per fold, and the model that leaves a fold
out comes from the totals minus that fold's counts. Every smoothing reads the
same counts, and all hash widths are counted in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.features import hashing_tf, tokenize, vector_entries
from textsieve.operators.metrics import accuracy_and_f1, confusion_cells
from textsieve.session import ensure_checkpoint_dir

# Stands for the row itself among a row's buckets: its counts are those of rows, its weight is the prior's.
ROW_BUCKET = -1
COUNTS = ("df", "tf_0", "tf_1")
KEY = ("buckets", "fold", "bucket")
# Models and test texts that meet in one task.
MODELS_PER_TASK = 100
TEXTS_PER_TASK = 50_000


def bucket_entries(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """``(row, label, fold, buckets, bucket, tf)``: each row's hashed terms for every width, and one entry for the row itself."""
    hashed = tokenize(rows)
    for width in widths:
        hashed = hashing_tf(output_col=f"hashed_{width}", num_buckets=width).transform(hashed)
    entry = lambda width, bucket, tf: F.struct(F.lit(width).alias("buckets"), bucket.cast("int").alias("bucket"), tf.cast("double").alias("tf"))
    of_width = lambda width: F.concat(
        F.array(entry(width, F.lit(ROW_BUCKET), F.lit(1.0))),
        F.transform(vector_entries(f"hashed_{width}"), lambda e: entry(width, e["bucket"], e["tf"])),
    )
    return hashed.select("row", "label", "fold", F.inline(F.concat(*map(of_width, widths))))


def left_out_weights(counts: DataFrame, folds: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """``(buckets, fold, bucket, weights)``: what a term adds to the spam margin under the models that leave ``fold`` out.

    ``counts`` has the columns ``buckets``, ``bucket``, ``fold``, ``df`` and the
    term counts of both classes. ``weights`` has one value for each smoothing.
    """
    own = counts.select(*KEY, *[F.col(c).alias(f"own_{c}") for c in COUNTS])
    totals = counts.groupBy("buckets", "bucket").agg(*[F.sum(c).alias(c) for c in COUNTS])
    others = totals.withColumn("fold", F.explode(F.lit(list(folds)))).join(own, list(KEY), "left")
    others = others.select(*KEY, *[(F.col(c) - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in COUNTS])
    return model_weights(others, smoothings)


def model_weights(counts: DataFrame, smoothings: Sequence[float]) -> DataFrame:
    """``(buckets, fold, bucket, weights)``: what a term adds to the spam margin under the model trained on each fold's ``counts``."""
    rows = counts.where(F.col("bucket") == ROW_BUCKET)
    size = F.broadcast(rows.select("buckets", "fold", F.col("df").alias("n")))  # one row for each width and fold
    terms = counts.where(F.col("bucket") != ROW_BUCKET).join(size, ["buckets", "fold"])
    terms = terms.withColumn("idf", F.log((F.col("n") + 1) / (F.col("df") + 1)))
    terms = terms.select(*KEY, "idf", *[(F.col("idf") * F.col(f"tf_{k}")).alias(f"sum_{k}") for k in (0, 1)])
    classes = terms.groupBy("buckets", "fold").agg(F.sum("sum_0").alias("all_0"), F.sum("sum_1").alias("all_1"))
    likelihood = lambda k, s: F.log((F.col(f"sum_{k}") + s) / (F.col(f"all_{k}") + F.col("buckets") * s))
    weights = F.array(*[F.col("idf") * (likelihood(1, s) - likelihood(0, s)) for s in smoothings])
    priors = F.array(*[F.log((F.col("tf_1") + s) / (F.col("tf_0") + s)) for s in smoothings])
    return terms.join(F.broadcast(classes), ["buckets", "fold"]).select(*KEY, weights.alias("weights")).union(
        rows.select(*KEY, priors.alias("weights"))
    )


def measure_models(tests: DataFrame, weights: DataFrame, num_buckets: int) -> DataFrame:
    """``(fold, test_rows, accuracy, weighted_f1, log_loss)`` of many models over the same ``tests(text, label)``.

    ``weights``: ``fold`` (the model's number from -1), ``bucket`` and ``weight``, as of ``model_weights``. Margins
    are summed up where they are computed, so that no row for each text and model is ever stored.
    """
    parts = math.ceil(tests.count() / TEXTS_PER_TASK)
    vector = F.unwrap_udt(F.col("hashed"))
    hashed = hashing_tf(output_col="hashed", num_buckets=num_buckets).transform(tokenize(tests)).select(
        F.pmod(F.xxhash64("text"), F.lit(parts or 1)).cast("int").alias("part"),
        F.col("label").cast("int").alias("label"),
        F.concat(vector["indices"], F.array(F.lit(num_buckets))).alias("terms"),  # the last stands for the row itself
        F.concat(vector["values"], F.array(F.lit(1.0))).alias("tf"),
    )
    term = F.when(F.col("bucket") == ROW_BUCKET, num_buckets).otherwise(F.col("bucket")).alias("term")
    weights = weights.select(F.floor((F.col("fold") + 1) / MODELS_PER_TASK).cast("int").alias("models"), "fold", term, "weight")
    blocks = weights.where(F.col("term") == num_buckets).select("models").distinct().collect()
    blocks = F.array([F.lit(r["models"]) for r in blocks])
    hashed = hashed.withColumn("models", F.explode(blocks)).groupBy("part", "models")
    weights = weights.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))).groupBy("part", "models")

    def measure(texts: pa.Table, models: pa.Table) -> pa.Table:
        folds, model = np.unique(models["fold"].to_numpy(), return_inverse=True)
        weight = np.zeros((num_buckets + 1, len(folds)))
        weight[models["term"].to_numpy(), model] = models["weight"].to_numpy()
        sums = np.zeros((5, len(folds)))
        for batch in texts.to_batches(max_chunksize=500):
            spam = batch["label"].to_numpy()[:, None] == 1
            each = weight[batch["terms"].flatten().to_numpy()] * batch["tf"].flatten().to_numpy()[:, None]
            lengths = batch["terms"].value_lengths().to_numpy()
            margin = np.add.reduceat(each, np.cumsum(lengths) - lengths)
            found = margin > 0
            cells = [~spam & ~found, ~spam & found, spam & ~found, spam & found, np.logaddexp(0, np.where(spam, -margin, margin))]
            sums += [cell.sum(axis=0) for cell in cells]
        return pa.table({"fold": folds.astype(np.int32), **dict(zip(("tn", "fp", "fn", "tp", "loss"), sums))})

    cells = ("tn", "fp", "fn", "tp")
    found = hashed.cogroup(weights).applyInArrow(measure, "fold int, tn double, fp double, fn double, tp double, loss double")
    found = found.groupBy("fold").agg(*[F.sum(c).cast("bigint").alias(c) for c in cells], F.sum("loss").alias("loss"))
    found = found.withColumn("n", sum((F.col(c) for c in cells[1:]), F.col(cells[0]))).where("n > 0")
    return accuracy_and_f1(found.withColumn("log_loss", F.col("loss") / F.col("n")).drop("loss"))


def left_out_margins(rows: DataFrame, widths: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """``(buckets, row, label, margins)``: each row's spam margin under models fitted on the rows of all other folds.

    ``rows``: ``row`` (unique), cleaned ``text``, ``label`` 0 or 1, and ``fold``.
    ``margins`` has one value for each smoothing.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    entries = bucket_entries(rows, widths).checkpoint()
    of_class = lambda k: F.sum(F.when(F.col("label") == k, F.col("tf")).otherwise(0.0))
    counts = entries.groupBy(*KEY).agg(F.count(F.lit(1)).alias("df"), of_class(0).alias("tf_0"), of_class(1).alias("tf_1"))
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    # At most one row for each fold and bucket of each width, however many texts there are.
    weights = F.broadcast(left_out_weights(counts, folds, smoothings))
    margins = [F.sum(F.col("tf") * F.col("weights")[i]) for i in range(len(smoothings))]
    return entries.join(weights, list(KEY)).groupBy("buckets", "row", "label").agg(F.array(*margins).alias("margins"))


def cross_validate(rows: DataFrame, widths: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """``(buckets, smoothing, test_rows, accuracy, weighted_f1)`` over the left-out predictions of all rows together."""
    each = F.arrays_zip(F.lit([float(s) for s in smoothings]).alias("smoothing"), F.col("margins").alias("margin"))
    margins = left_out_margins(rows, widths, smoothings).select("buckets", "label", F.inline(each))
    predicted = margins.withColumn("prediction", (F.col("margin") > 0).cast("int"))
    return accuracy_and_f1(confusion_cells(predicted, ["buckets", "smoothing"]))
