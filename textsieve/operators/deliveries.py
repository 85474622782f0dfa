"""Inbound message operators: collapsing repeated deliveries and building message text.

A redelivery keeps its message id. The first delivery of an id is the one
with the smallest ``received_at``; it is found with a partial aggregation
(``min`` over a struct led by ``received_at``), so an id delivered very often
is folded inside each task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions import message_text

# Columns of a first delivery that the scoring and feedback jobs share. Using the same columns
# everywhere makes their plans identical, so Spark reuses one shuffle of the inbound table.
FIRST_DELIVERY_COLUMNS = ("message_id", "received_at", "sender", "subject", "body")


def first_deliveries(inbound: DataFrame, id_col: str = "message_id", time_col: str = "received_at") -> DataFrame:
    """One row per id with the columns of its earliest delivery and ``deliveries`` (all rows)."""
    others = [c for c in inbound.columns if c not in (id_col, time_col)]
    earliest = F.min(F.struct(F.col(time_col), *[F.col(c) for c in others]))
    grouped = inbound.groupBy(id_col).agg(earliest.alias("_first"), F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    return grouped.select(id_col, F.col(f"_first.{time_col}").alias(time_col), *[F.col(f"_first.{c}").alias(c) for c in others], "deliveries")


def with_message_text(df: DataFrame, out_col: str = "text") -> DataFrame:
    """Add the scored text of a message: subject and body joined by one space, null subject left out."""
    return df.withColumn(out_col, message_text("subject", "body"))
