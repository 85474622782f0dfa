"""Rows in key order with access to the next row, without sorting in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.sharding import range_of

LOWEST = -(2**63)


def ranges_with_next(texts: DataFrame, ranges: int) -> DataFrame:
    """Rows ``(doc_id, text)`` as ``(range, copied, doc_id, text)``, sorted within partitions.

    Rows are ordered by id, null first, then by a hash of the text, and cut
    into ranges that each lie in one partition. Every range ends with a copy of
    the row that follows it, marked ``copied``; after the last row comes the
    first. Equal first rows give several copies. Each text is shuffled once.
    """
    key = F.coalesce("doc_id", F.lit(LOWEST).cast("bigint"))
    keyed = texts.select("doc_id", "text", key.alias("key"), F.xxhash64("text").alias("tie"))
    cuts = texts.select("doc_id").where("doc_id is not null").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    in_range = range_of(F.col("key"), sorted({int(c) for c in cuts or []}))
    firsts = keyed.groupBy(in_range.alias("range")).agg(F.min(F.struct("key", "tie")).alias("first")).orderBy("range").collect()
    if not firsts:
        return keyed.select(F.lit(0).alias("range"), F.lit(False).alias("copied"), "doc_id", "text")
    # The first row of a range also goes to the range before it, that of the first range to the last.
    size = firsts[-1]["range"] + 1
    key_of, tie_of, before = [LOWEST] * size, [0] * size, [0] * size
    for i, row in enumerate(firsts):
        key_of[row["range"]], tie_of[row["range"]], before[row["range"]] = *row["first"], firsts[i - 1]["range"]
    at = lambda values, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("own") + 1)
    is_first = (F.col("key") == at(key_of, "bigint")) & (F.col("tie") == at(tie_of, "bigint"))
    own = F.struct(F.col("own").alias("range"), F.lit(False).alias("copied"))
    copy = F.struct(at(before, "int").alias("range"), F.lit(True).alias("copied"))
    sent = keyed.withColumn("own", in_range).withColumn("to", F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))))
    partitions = max(1, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        sent.select("to.range", "to.copied", "key", "tie", "doc_id", "text")
        .repartition(partitions, "range")
        .sortWithinPartitions("range", "copied", "key", "tie")
        .select("range", "copied", "doc_id", "text")
    )


def consecutive(rows: Iterable[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Each original row of ``ranges_with_next`` with the row after it; rows begin with ``range`` and ``copied``."""
    before = None
    for row in rows:
        if before is not None and not before[1] and before[0] == row[0]:
            yield before, row
        before = row
