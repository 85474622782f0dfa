"""Evaluation of scored rows ``(label, prediction, margin)``.

Every metric except AUC derives from the four confusion counts, which one
aggregation over the scored rows produces; AUC uses the exact distributed
ranking of ``textsieve.operators.ranking``. Undefined ratios are null, never
errors (``try_divide``), and an undefined class F1 counts as 0 in the weighted F1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators.ranking import auc, roc_points


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Rows per observed (label, prediction) pair, ascending by label then prediction."""
    return (
        scored.groupBy(F.col("label").cast("int").alias("label"), F.col("prediction").cast("double").alias("prediction"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("label", "prediction")
    )


def confusion_cells(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    lab = F.col("label").cast("int")
    pred = F.col("prediction").cast("int")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if((lab == 0) & (pred == 0)).cast("bigint").alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).cast("bigint").alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).cast("bigint").alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).cast("bigint").alias("tp"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Exactly two rows, label 0 and 1, with predicted_0 and predicted_1 counts (0 when empty)."""
    c = confusion_cells(scored).first()
    spark = scored.sparkSession
    rows = [(0, int(c["tn"]), int(c["fp"])), (1, int(c["fn"]), int(c["tp"]))]
    return spark.createDataFrame(rows, "label int, predicted_0 bigint, predicted_1 bigint")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _class_f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.coalesce(_ratio(2 * tp, 2 * tp + fp + fn), F.lit(0.0))


def accuracy_and_f1(cells: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 from confusion cells (null when there are no rows)."""
    n, tn, fp, fn, tp = (F.col(c) for c in ("n", "tn", "fp", "fn", "tp"))
    n1 = tp + fn
    n0 = tn + fp
    weighted = _ratio(n0, n) * _class_f1(tn, fn, fp) + _ratio(n1, n) * _class_f1(tp, fp, fn)
    others = [c for c in cells.columns if c not in ("n", "tn", "fp", "fn", "tp")]
    return cells.select(
        *others,
        F.col("n").alias("test_rows"),
        _ratio(tp + tn, n).alias("accuracy"),
        F.when(n > 0, weighted).alias("weighted_f1"),
    )


def log_loss(label: str = "label", margin: str = "margin") -> Column:
    """Mean of ``ln(1 + exp(-margin))`` for spam and ``ln(1 + exp(margin))`` for ham, without overflow."""
    against = F.when(F.col(label) == 1, -F.col(margin)).otherwise(F.col(margin))
    return F.avg(F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against))))


def holdout_metrics(scored: DataFrame, score_col: str = "margin") -> DataFrame:
    """One row: test rows, accuracy, weighted F1 and exact AUC by ``score_col``."""
    base = accuracy_and_f1(confusion_cells(scored))
    area = auc(scored, score_col)
    return _one_row_join(base, area).select(
        F.col("test_rows").cast("bigint"), "accuracy", "weighted_f1", F.col("auc").cast("double")
    )


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two one-row aggregates side by side."""
    l = left.withColumn("_k", F.lit(1))
    r = right.withColumn("_k", F.lit(1))
    return l.join(r, "_k", "left").drop("_k")


def precision_recall(scored: DataFrame) -> DataFrame:
    """Per class 0 and 1: precision, recall, F1 and support (undefined ratios are null)."""
    c = confusion_cells(scored)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))

    def per_class(label: int, hit: Column, predicted: Column, support: Column) -> DataFrame:
        precision = _ratio(hit, predicted)
        recall = _ratio(hit, support)
        f1 = F.when(
            precision.isNotNull() & recall.isNotNull(),
            F.when((precision + recall) == 0, F.lit(0.0)).otherwise(
                F.try_divide(2 * precision * recall, precision + recall)
            ),
        )
        return c.select(
            F.lit(label).cast("int").alias("label"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    return per_class(0, tn, tn + fn, tn + fp).unionByName(per_class(1, tp, tp + fp, tp + fn))


def grouped_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Accuracy, precision and recall of class 1 per group."""
    c = confusion_cells(scored, group_cols)
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n"))
    return c.select(
        *group_cols,
        n.alias("messages"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )


def roc_curve(scored: DataFrame, score_col: str = "margin") -> DataFrame:
    return roc_points(scored, score_col)
