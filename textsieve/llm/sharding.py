"""Size-balanced shards by range partitioning with sampled splitters.

Records are ordered by a key. A sample of the keys, drawn in proportion to
record size, gives the quantile boundaries of many small ranges; ranges that
turn out overfull, such as one key that holds a third of all rows, are
subdivided. The exact totals of the pieces place every record on the line of
all bytes, and equal stretches of that line are the shards. No task sorts more
than one piece, and only small columns are shuffled.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.session import ensure_checkpoint_dir

LARGEST = 2**63 - 1


def _boundaries(sample: list[tuple[int, int]], ranges: int) -> list[int]:
    """Keys that cut a ``(key, weight)`` sample, sorted by key, into ranges of about equal weight."""
    ends = list(accumulate(weight for _, weight in sample))
    chosen, step = [], (ends[-1] if ends else 0) / ranges
    for (key, _), end in zip(sample, ends):
        if end > step * (len(chosen) + 1):
            chosen.append(key)
            while end > step * (len(chosen) + 1):
                chosen.append(key)
    return sorted(set(chosen))


def range_of(key: Column, boundaries: list[int]) -> Column:
    """Number of boundaries at or below the key, by binary search."""
    depth = max(1, len(boundaries).bit_length())
    padded = F.lit([*boundaries, *[LARGEST] * (2**depth - 1 - len(boundaries))])
    steps = F.lit([2**i for i in reversed(range(depth))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.element_at(padded, at + step) <= key, at + step).otherwise(at)
    )


def assign_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    shards: int = 16,
    ranges_per_shard: int = 16,
    rows_per_range: int = 1_000_000,
    samples_per_range: int = 32,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every record.

    Shard sizes differ from their mean by less than the largest record. Pass
    only the columns needed: they are written to the checkpoint folder, which
    pins the order of equal records. ``key`` is a whole number (null: lowest),
    ``size`` a count of 0 or more (null: 0). Existing columns named ``shard``
    or ``slot`` are replaced. What the driver holds is bounded by the number of
    ranges, one for each ``rows_per_range`` rows.
    """
    ensure_checkpoint_dir(records.sparkSession)
    carried = [c for c in records.columns if c not in ("shard", "slot")]
    lines = records.select(
        F.struct(*[records[c] for c in carried]).alias("row"),
        F.coalesce(key.cast("bigint"), F.lit(-(2**63)).cast("bigint")).alias("key"),
        F.coalesce(size.cast("bigint"), F.lit(0).cast("bigint")).alias("size"),
        F.monotonically_increasing_id().alias("line"),
    ).checkpoint()
    rows, total = lines.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    total = max(1, total)
    ranges = max(shards * ranges_per_shard, math.ceil(rows / rows_per_range))

    # A record is drawn once for each unit of the sampling step that its size covers, on average.
    chance = F.pmod(F.xxhash64("line", F.lit("sample")), F.lit(2**40)) / 2**40
    draws = F.floor(F.col("size") * (ranges * samples_per_range / total) + chance)
    sample = lines.select("key", draws.alias("draws")).where("draws > 0").groupBy("key").agg(F.sum("draws")).collect()
    in_range = range_of(F.col("key"), _boundaries(sorted(map(tuple, sample)), ranges))

    # Subdivide what holds more than twice its share of rows or bytes.
    measured = lines.groupBy(in_range.alias("range")).agg(F.count("*").alias("n"), F.sum("size").alias("s")).collect()
    shares = {r["range"]: max(r["n"] * ranges / max(1, rows), r["s"] * ranges / total) for r in measured}
    parts = [math.ceil(share) if (share := shares.get(i, 0)) > 2 else 1 for i in range(max(shares, default=0) + 1)]
    first = [0, *accumulate(parts)][:-1]
    pieces = lines.withColumn("range", in_range).select(
        "row",
        "key",
        "size",
        "line",
        (
            F.element_at(F.lit(first), F.col("range") + 1)
            + F.pmod(F.xxhash64("line", F.lit("part")), F.element_at(F.lit(parts), F.col("range") + 1))
        ).cast("int").alias("piece"),
    )

    counted = {r["piece"]: r for r in pieces.groupBy("piece").agg(F.sum("size").alias("s")).collect()}
    before = [0, *accumulate(counted[i]["s"] if i in counted else 0 for i in range(sum(parts)))]
    in_piece = Window.partitionBy("piece").orderBy("key", "line")
    middle = F.element_at(F.lit(before), F.col("piece") + 1) + F.sum("size").over(in_piece) - F.col("size") / 2
    placed = pieces.select(
        "row",
        "piece",
        F.row_number().over(in_piece).alias("at"),
        F.least(F.floor(middle * (shards / total)), F.lit(shards - 1)).cast("int").alias("shard"),
    ).checkpoint()

    # Slots: records of the shard in earlier pieces, then those before it in its own piece.
    runs = sorted(map(tuple, placed.groupBy("piece", "shard").agg(F.count("*"), F.min("at")).collect()))
    filled, offsets = [0] * shards, {}
    for piece, shard, n, at in runs:
        offsets[piece, shard] = filled[shard] - at
        filled[shard] += n
    # A piece meets few shards, so the offsets are as many as the pieces and the shard boundaries together.
    spark = records.sparkSession
    table = spark.createDataFrame(
        [(p, s, o) for (p, s), o in offsets.items()], "in_piece int, in_shard int, offset bigint"
    )
    joined = placed.join(F.broadcast(table), (F.col("piece") == F.col("in_piece")) & (F.col("shard") == F.col("in_shard")))
    return joined.select(
        *[F.col("row")[c].alias(c) for c in carried], "shard", (F.col("at") + F.col("offset")).cast("bigint").alias("slot")
    )
